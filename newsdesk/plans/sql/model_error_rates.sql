WITH per_input AS (
  SELECT (replied_at AT TIME ZONE 'UTC')::DATE AS day, task, model, input_sha256, count(*) AS calls, count(error) AS failures
  FROM model_replies GROUP BY ALL)
SELECT day, task, model, sum(calls)::BIGINT AS calls, sum(failures)::BIGINT AS failures, count(*) AS inputs,
       count(*) FILTER (WHERE calls > 1) AS retried_inputs
FROM per_input GROUP BY ALL
