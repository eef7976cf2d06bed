-- news volume hourly
SELECT SOURCE, date_trunc('hour', PUBLISHED_AT) AS HOUR, count(*) AS ROWS,
       count(DISTINCT RAW) AS ARTICLES, count(DISTINCT URL) AS URLS
FROM news_articles WHERE PUBLISHED_AT IS NOT NULL GROUP BY 1, 2
