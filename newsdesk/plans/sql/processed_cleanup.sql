SELECT DISTINCT title, CASE WHEN s = '' THEN 'unknown' ELSE s END AS summary,
       CASE WHEN c IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism') THEN c ELSE 'unknown' END AS category,
       url, published_at
FROM (SELECT *, trim(summary, {ws}) AS s, lower(trim(category, {ws})) AS c FROM news_processed)
WHERE coalesce(title, url, published_at) IS NOT NULL
