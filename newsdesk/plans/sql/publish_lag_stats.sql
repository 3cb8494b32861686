WITH {decoded}, l AS (
  SELECT category, (epoch_us(kafka_ts) - epoch_us(CASE WHEN regexp_full_match(published_at, {iso}) THEN try_cast(published_at AS TIMESTAMPTZ) END)) / 1e6 AS lag_s
  FROM decoded)
SELECT category, count(*) AS messages, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 86400) AS late, count(*) FILTER (WHERE lag_s < 0) AS ahead
FROM l WHERE lag_s IS NOT NULL GROUP BY category
