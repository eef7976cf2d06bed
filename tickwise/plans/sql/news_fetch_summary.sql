-- news fetch summary
WITH pages AS (
    SELECT DISTINCT * FROM news_pages),
judged AS (
    SELECT *, coalesce(status IS NOT NULL AND status < 400 AND json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.articles') = 'ARRAY' AND json_array_length(body, '$.articles') > 0, false) AS good,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'
                THEN json_array_length(body, '$.articles') END AS n
    FROM pages WHERE page BETWEEN 1 AND 2),
ruled AS (
    SELECT *, sum(CASE WHEN good THEN 1 ELSE 0 END) OVER (PARTITION BY fetch_id ORDER BY page
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = page AS kept
    FROM judged),
landed AS (SELECT fetch_id, any_value(query) AS query, any_value(language) AS language,
                  count(DISTINCT page) AS PAGES_LANDED, count(*) AS LANDINGS FROM news_pages GROUP BY 1),
k AS (SELECT fetch_id, count(*) FILTER (WHERE kept) AS pk, coalesce(sum(n) FILTER (WHERE kept), 0) AS ak,
             list(page) FILTER (WHERE good) AS goods FROM ruled GROUP BY 1)
SELECT l.fetch_id, l.query, l.language, l.PAGES_LANDED, l.LANDINGS,
       CAST(CASE WHEN NOT list_contains(coalesce(k.goods, []), 1) THEN 1
                 WHEN NOT list_contains(coalesce(k.goods, []), 2) THEN 2 END AS INTEGER) AS STOP_PAGE,
       CAST(coalesce(k.pk, 0) AS BIGINT) AS PAGES_KEPT, CAST(coalesce(k.ak, 0) AS BIGINT) AS ARTICLES_KEPT
FROM landed l LEFT JOIN k ON l.fetch_id = k.fetch_id
