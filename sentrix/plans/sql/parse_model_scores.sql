-- Class probabilities parsed from the scorer's JSON, one row per scored key.
SELECT acct_no, fc_agg_summary_date, model_version, p AS probability_1, 1 - p AS probability_0
FROM (SELECT acct_no, fc_agg_summary_date, model_version,
             TRY_CAST(json_extract_string(CASE WHEN json_valid(score_result) THEN score_result END,
                                          '$."probability(1)"') AS DOUBLE) AS p
      FROM (SELECT DISTINCT * FROM model_scores))
