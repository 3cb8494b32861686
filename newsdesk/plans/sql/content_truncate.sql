WITH {decoded}, x AS (SELECT msg_offset, substring(content, 1, 3000) AS model_input FROM decoded
                      WHERE coalesce(length(trim(content, {ws})) >= 50, false))
SELECT msg_offset, model_input, CAST(length(model_input) AS INTEGER) AS n_chars, sha256(model_input) AS input_sha256 FROM x
