WITH {decoded}
SELECT category, count(*) AS messages, count(*) FILTER (WHERE content IS NULL) AS null_content,
       count(*) FILTER (WHERE NOT coalesce(length(trim(content, {ws})) >= 50, false)) AS gated,
       count(*) FILTER (WHERE length(content) > 3000) AS over_limit
FROM decoded GROUP BY category
