WITH {decoded}, w AS (
  SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS day, coalesce('u' || url, 'm' || msg_offset) AS article,
         lower(unnest(regexp_extract_all(concat_ws(chr(10), title, content), '\p{L}+'))) AS word FROM decoded),
d AS (SELECT day, word, count(DISTINCT article) AS articles FROM w GROUP BY day, word),
b AS (
  SELECT *, coalesce(sum(articles) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7.0 AS baseline
  FROM d),
s AS (SELECT *, (articles - baseline) / sqrt(baseline + 1) AS surge FROM b
      WHERE day >= (SELECT CAST(timezone('UTC', min(kafka_ts)) AS DATE) + 7 FROM topic_messages)),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY surge DESC, word) AS rank FROM s)
SELECT day, CAST(rank AS INTEGER) AS rank, word, articles, CAST(baseline AS DOUBLE) AS baseline, surge FROM r WHERE rank <= 20
