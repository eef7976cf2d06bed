-- news pages kept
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
    FROM judged)
SELECT fetch_id, page, n AS ARTICLES FROM ruled WHERE kept
