WITH {decoded}
SELECT msg_offset, url, CASE WHEN url IS NOT NULL THEN sha256(url) WHEN value IS NOT NULL THEN sha256(value) END AS article_id
FROM decoded
