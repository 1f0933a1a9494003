-- AUC (ties count half) and Gini per model version.
WITH d AS (SELECT DISTINCT * FROM model_scores),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date,
             CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot),
x AS (SELECT p.*, s.label FROM p JOIN s USING (acct_no, fc_agg_summary_date)
      WHERE p.p IS NOT NULL AND s.label IS NOT NULL),
c AS (SELECT model_version, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM x GROUP BY ALL),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT model_version, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (below + 0.5 * neg)) AS wins FROM b GROUP BY ALL)
SELECT model_version, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 2 * wins / (n_pos * n_neg) - 1 END AS gini
FROM a
