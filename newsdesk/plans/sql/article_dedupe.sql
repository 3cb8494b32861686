WITH {decoded}, a AS (
  SELECT sha256(url) AS article_id, msg_offset, url, title, category,
         row_number() OVER (PARTITION BY sha256(url) ORDER BY msg_offset) AS rn,
         count(*) OVER (PARTITION BY sha256(url)) AS occurrences
  FROM decoded WHERE url IS NOT NULL)
SELECT article_id, msg_offset, url, title, category, occurrences FROM a WHERE rn = 1
