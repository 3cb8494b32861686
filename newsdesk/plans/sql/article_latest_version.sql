WITH {decoded}, a AS (
  SELECT sha256(url) AS article_id, msg_offset, url, title, content, published_at, category,
         row_number() OVER (PARTITION BY sha256(url) ORDER BY kafka_ts DESC, msg_offset DESC) AS rn,
         count(*) OVER (PARTITION BY sha256(url)) AS versions
  FROM decoded WHERE url IS NOT NULL)
SELECT article_id, msg_offset, url, title, content, published_at, category, versions FROM a WHERE rn = 1
