WITH sources AS (
  SELECT url, string_agg(substring(content, 1, 3000), ' ') AS text FROM news_articles
  WHERE url IS NOT NULL AND content IS NOT NULL GROUP BY url
), told AS (
  SELECT DISTINCT p.url, p.summary, s.text,
         list_distinct(regexp_extract_all(lower(p.summary), '\p{L}+')) AS words, list_distinct(regexp_extract_all(lower(s.text), '\p{L}+')) AS given
  FROM news_processed p JOIN sources s ON s.url = p.url
  WHERE lower(trim(p.summary, {ws})) NOT IN ('', 'unknown')
)
SELECT url, summary,
       list_sort(list_filter(list_distinct(regexp_extract_all(summary, '[0-9]+')), lambda n: NOT list_contains(regexp_extract_all(text, '[0-9]+'), n))) AS unsupported_numbers,
       CASE WHEN len(words) > 0 THEN len(list_intersect(words, given)) / len(words) END AS coverage
FROM told
