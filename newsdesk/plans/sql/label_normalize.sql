SELECT request_id, input_sha256,
       CASE WHEN lower(trim(reply, {ws})) IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism', 'unknown')
            THEN lower(trim(reply, {ws})) ELSE 'unknown' END AS label
FROM model_replies WHERE task = 'label'
