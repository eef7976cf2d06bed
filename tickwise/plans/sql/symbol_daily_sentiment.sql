-- symbol daily sentiment
WITH dsent AS (
    SELECT SYMBOL, CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) AS DAY,
           count(*) AS ARTICLES, count(SENTIMENT_SCORE) AS SCORED, avg(SENTIMENT_SCORE) AS AVG_SENTIMENT
    FROM news_articles_sentiment
    WHERE SYMBOL IS NOT NULL AND PUBLISHED_AT IS NOT NULL
    GROUP BY 1, 2)
SELECT * FROM dsent
