-- Roles, clustering and anomaly flags and weights of the columns of feature set 101 v1.
SELECT DISTINCT column_name,
       CASE ml_type WHEN 1 THEN 'id' WHEN 3 THEN 'label' ELSE 'feature' END AS role,
       is_cluster = 1 AND ds_type = 1 AS cluster_numeric,
       is_cluster = 1 AND ds_type = 2 AS cluster_categorical,
       is_anomaly = 1 AS anomaly,
       CAST(anomaly_pos_weight AS DOUBLE) AS pos_weight, CAST(anomaly_neg_weight AS DOUBLE) AS neg_weight
FROM feature_catalog WHERE model_id = 101 AND model_version = 1
