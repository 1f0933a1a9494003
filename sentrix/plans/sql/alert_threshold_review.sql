WITH resolved AS (
  SELECT crime_type, model_version, score, CAST(resolution = 'true_positive' AS INTEGER) AS hit
  FROM alert_history WHERE status = 'closed' AND resolution IS NOT NULL
)
SELECT crime_type, model_version, i / 20.0::DOUBLE AS threshold, count(*) FILTER (score >= i / 20.0::DOUBLE) AS alerts,
       coalesce(sum(hit) FILTER (score >= i / 20.0::DOUBLE), 0) AS true_positives,
       coalesce(sum(hit) FILTER (score >= i / 20.0::DOUBLE), 0) / nullif(count(*) FILTER (score >= i / 20.0::DOUBLE), 0) AS precision,
       coalesce(sum(hit) FILTER (score >= i / 20.0::DOUBLE), 0) / nullif(sum(hit), 0) AS recall
FROM resolved, range(10, 20) t(i) GROUP BY crime_type, model_version, i
