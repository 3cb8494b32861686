SELECT url, count(*) AS archived_rows, min(title) AS first_title
FROM news_articles WHERE url IS NOT NULL AND url NOT IN (SELECT url FROM news_processed WHERE url IS NOT NULL)
GROUP BY url
