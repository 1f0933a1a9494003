-- End state of the login stream: one row per event, channel normalised, attributes read from JSON.
SELECT DISTINCT event_id, acct_no, event_ts, received_ts, event_type, lower(trim(channel)) AS channel,
       CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.ua') END AS user_agent,
       CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.lang') END AS lang,
       TRY_CAST(CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.mfa') END AS BOOLEAN) AS mfa
FROM login_events
