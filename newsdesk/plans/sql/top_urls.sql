WITH {decoded}, c AS (SELECT url, count(*) AS messages FROM decoded WHERE url IS NOT NULL GROUP BY url),
r AS (SELECT row_number() OVER (ORDER BY messages DESC, url ASC) AS rank, url, messages FROM c)
SELECT CAST(rank AS INTEGER) AS rank, url, messages FROM r WHERE rank <= 20
