WITH {latest}, x AS (
  SELECT title, url, published_at, coalesce(length(trim(content, {ws})) >= 50, false) AS passes,
         sha256(substring(content, 1, 3000)) AS h FROM news_articles)
SELECT title,
  CASE WHEN NOT passes OR s.task IS NULL OR s.error IS NOT NULL OR coalesce(trim(s.reply, {ws}), '') = '' THEN 'unknown'
       ELSE trim(s.reply, {ws}) END AS summary,
  CASE WHEN passes AND l.task IS NOT NULL AND l.error IS NULL
        AND lower(trim(l.reply, {ws})) IN ('sports', 'pharma', 'technology', 'banking', 'startups', 'terrorism', 'unknown')
       THEN lower(trim(l.reply, {ws})) ELSE 'unknown' END AS category,
  url, published_at
FROM x LEFT JOIN latest s ON s.task = 'summary' AND s.input_sha256 = x.h AND x.passes
       LEFT JOIN latest l ON l.task = 'label' AND l.input_sha256 = x.h AND x.passes
