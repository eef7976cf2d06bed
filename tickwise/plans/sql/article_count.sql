-- article count
SELECT count(*) AS ARTICLES FROM news_articles
