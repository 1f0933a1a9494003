-- Members of feature set aml_superv_01 with metadata and dataset alias.
SELECT m.feature_id, f.feature, f.source, f.status, f.ds_type, 'feat' || CAST(m.feature_id AS VARCHAR) AS column_alias
FROM (SELECT DISTINCT feature_id FROM feature_membership WHERE model_id = 'aml_superv_01') m
JOIN feature_metadata f USING (feature_id)
