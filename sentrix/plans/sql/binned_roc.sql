-- AUC and Gini per model version over the thresholds i/99, with (0,0) and (1,1) added.
WITH d AS (SELECT DISTINCT * FROM model_scores),
p AS (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p FROM d),
s AS (SELECT DISTINCT acct_no, fc_agg_summary_date,
             CASE bust_out WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS label FROM feature_snapshot),
x AS (SELECT p.*, s.label FROM p JOIN s USING (acct_no, fc_agg_summary_date)
      WHERE p.p IS NOT NULL AND s.label IS NOT NULL),
t AS (SELECT i, i / 99.0 AS thr FROM range(0, 100) r(i)),
v AS (SELECT DISTINCT model_version FROM x),
pt AS (SELECT v.model_version, t.thr,
              (SELECT count(*) FROM x WHERE x.model_version = v.model_version AND x.label = 0 AND x.p >= t.thr) AS fp,
              (SELECT count(*) FROM x WHERE x.model_version = v.model_version AND x.label = 1 AND x.p >= t.thr) AS tp
       FROM v, t),
tot AS (SELECT model_version, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM x GROUP BY ALL),
curve AS (SELECT model_version, fp / N AS fpr, tp / P AS tpr FROM pt JOIN tot USING (model_version) WHERE P > 0 AND N > 0
          UNION ALL SELECT model_version, 0.0, 0.0 FROM tot WHERE P > 0 AND N > 0
          UNION ALL SELECT model_version, 1.0, 1.0 FROM tot WHERE P > 0 AND N > 0),
ar AS (SELECT model_version, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS a FROM curve
       WINDOW w AS (PARTITION BY model_version ORDER BY fpr, tpr))
SELECT tot.model_version, s.auc, 2 * s.auc - 1 AS gini
FROM tot LEFT JOIN (SELECT model_version, sum(a) AS auc FROM ar GROUP BY ALL) s USING (model_version)
