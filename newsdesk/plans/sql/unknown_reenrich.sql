WITH {latest}, c AS (
  SELECT title, url, published_at, min(content) AS content FROM news_articles
  WHERE length(trim(content, {ws})) >= 50 AND coalesce(title, url, published_at) IS NOT NULL GROUP BY 1, 2, 3),
x AS (
  SELECT p.*, sha256(substring(c.content, 1, 3000)) AS h
  FROM news_processed p LEFT JOIN c ON c.title IS NOT DISTINCT FROM p.title AND c.url IS NOT DISTINCT FROM p.url
   AND c.published_at IS NOT DISTINCT FROM p.published_at)
SELECT x.title,
  CASE WHEN x.summary = 'unknown' AND s.error IS NULL AND trim(s.reply, {ws}) <> '' THEN trim(s.reply, {ws}) ELSE x.summary END AS summary,
  CASE WHEN x.category = 'unknown' AND l.error IS NULL
        AND lower(trim(l.reply, {ws})) IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism')
       THEN lower(trim(l.reply, {ws})) ELSE x.category END AS category,
  x.url, x.published_at
FROM x LEFT JOIN latest s ON s.task = 'summary' AND s.input_sha256 = x.h
       LEFT JOIN latest l ON l.task = 'label' AND l.input_sha256 = x.h
