-- duplicate content groups
WITH k AS (
    SELECT lower(regexp_replace(regexp_replace(CONTENT, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS CONTENT_KEY,
           RAW, SOURCE, PUBLISHED_AT
    FROM news_articles WHERE CONTENT IS NOT NULL),
per_raw AS (SELECT CONTENT_KEY, RAW, any_value(SOURCE) AS src, min(PUBLISHED_AT) AS pub FROM k
            WHERE CONTENT_KEY <> '' GROUP BY 1, 2)
SELECT CONTENT_KEY, count(*) AS ARTICLES, count(DISTINCT src) AS SOURCES, min(pub) AS FIRST_PUBLISHED
FROM per_raw GROUP BY 1 HAVING count(*) >= 2
