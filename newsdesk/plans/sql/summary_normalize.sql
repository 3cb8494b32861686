SELECT request_id, input_sha256,
       CASE WHEN coalesce(trim(reply, {ws}), '') = '' THEN 'unknown' ELSE trim(reply, {ws}) END AS summary
FROM model_replies WHERE task = 'summary'
