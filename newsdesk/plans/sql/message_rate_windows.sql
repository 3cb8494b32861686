WITH {decoded}
SELECT time_bucket(INTERVAL 1 HOUR, kafka_ts, 'UTC') AS window_start, category, count(*) AS messages FROM decoded GROUP BY 1, 2
