WITH a AS (SELECT DISTINCT url, category AS feed_tag FROM news_articles WHERE url IS NOT NULL),
p AS (SELECT DISTINCT url, category AS label FROM news_processed WHERE url IS NOT NULL)
SELECT feed_tag, label, count(*) AS urls FROM a JOIN p USING (url) GROUP BY feed_tag, label
