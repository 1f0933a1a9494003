-- Anomaly weights of set 101 v1: absolute, zeros to one, each side scaled to sum to one.
WITH w AS (SELECT column_name AS feature,
                  CASE WHEN abs(anomaly_pos_weight) = 0 THEN 1.0 ELSE abs(anomaly_pos_weight) END AS wp,
                  CASE WHEN abs(anomaly_neg_weight) = 0 THEN 1.0 ELSE abs(anomaly_neg_weight) END AS wn
           FROM feature_catalog WHERE model_id = 101 AND model_version = 1 AND is_anomaly = 1)
SELECT feature, wp / sum(wp) OVER () AS pos_weight, wn / sum(wn) OVER () AS neg_weight FROM w
