WITH a AS (SELECT row_number() OVER () AS doc, * FROM (SELECT DISTINCT title, content, url FROM news_articles)),
t AS (SELECT *, regexp_extract_all(lower(concat_ws(chr(10), title, content)), '[\p{L}\p{N}]+') AS words FROM a),
z AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean_length FROM t),
q AS (SELECT DISTINCT topic_id, unnest(regexp_extract_all(lower(topic), '[\p{L}\p{N}]+')) AS word FROM feed_topics),
c AS (SELECT doc, word, count(*) AS f FROM (SELECT doc, unnest(words) AS word FROM t) GROUP BY doc, word),
n AS (SELECT word, count(*) AS n FROM c GROUP BY word),
s AS (
  SELECT q.topic_id, c.doc, sum(ln(1 + (z.n_docs - n.n + 0.5::DOUBLE) / (n.n + 0.5::DOUBLE)) * 2.2::DOUBLE * c.f
         / (c.f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * len(t.words) / z.mean_length)) ORDER BY q.word) AS score
  FROM q JOIN c USING (word) JOIN n USING (word) JOIN t USING (doc) CROSS JOIN z GROUP BY q.topic_id, c.doc),
r AS (SELECT topic_id, url, title, score, row_number() OVER (PARTITION BY topic_id
        ORDER BY score DESC, url NULLS LAST, title NULLS LAST, content NULLS LAST) AS rank FROM s JOIN a USING (doc))
SELECT topic_id, CAST(rank AS INTEGER) AS rank, url, title, score FROM r WHERE rank <= 10
