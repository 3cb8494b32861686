WITH {decoded}, h AS (
  SELECT url, CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host FROM decoded)
SELECT host, count(*) AS messages, count(DISTINCT url) AS urls FROM h GROUP BY host
