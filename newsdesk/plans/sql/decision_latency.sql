WITH {decoded}, seen AS (
  SELECT sha256(url) AS article_id, min(kafka_ts) AS arrived_at FROM decoded WHERE url IS NOT NULL GROUP BY 1),
d AS (SELECT article_id, category, min(decided_at) AS decided_at FROM decision_log GROUP BY ALL),
l AS (SELECT category, (epoch_us(decided_at) - epoch_us(arrived_at)) / 1e6 AS latency_s FROM d JOIN seen USING (article_id))
SELECT category, count(*) AS articles, avg(latency_s) AS avg_latency_s, max(latency_s) AS max_latency_s,
       count(*) FILTER (WHERE latency_s < 0) AS decided_before_arrival
FROM l GROUP BY category
