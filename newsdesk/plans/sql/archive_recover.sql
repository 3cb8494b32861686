WITH {decoded}, m AS (
  SELECT title, content, url, category, published_at, 1 AS n FROM decoded
  WHERE payload IS NOT NULL AND list_has_all(json_keys(payload), ['title', 'content', 'url', 'published_at', 'category'])
  UNION ALL SELECT title, content, url, category, published_at, -1 FROM news_articles),
g AS (SELECT title, content, url, category, published_at, sum(n) AS n FROM m GROUP BY 1, 2, 3, 4, 5 HAVING sum(n) > 0)
SELECT title, content, url, category, published_at FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) FROM g)
