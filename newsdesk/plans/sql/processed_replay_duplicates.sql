SELECT title, summary, category, url, published_at, count(*) AS copies
FROM news_processed GROUP BY ALL HAVING count(*) > 1
