WITH {latest}
SELECT task, input_sha256, request_id, CASE WHEN error IS NOT NULL THEN 'failed' ELSE 'ok' END AS outcome, reply, error, attempts
FROM latest
