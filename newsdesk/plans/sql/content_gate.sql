WITH {decoded}
SELECT msg_offset, coalesce(length(trim(content, {ws})) >= 50, false) AS passes FROM decoded
