-- top sentiment articles
WITH r AS (
    SELECT DISTINCT SYMBOL, TITLE, CONTENT, PUBLISHED_AT, SENTIMENT_SCORE FROM news_articles_sentiment
    WHERE SYMBOL IS NOT NULL AND SENTIMENT_SCORE IS NOT NULL)
SELECT SYMBOL, 'top' AS SIDE, TITLE, CONTENT, PUBLISHED_AT, SENTIMENT_SCORE FROM (
    SELECT *, rank() OVER (PARTITION BY SYMBOL ORDER BY SENTIMENT_SCORE DESC) AS rk FROM r) WHERE rk <= 3
UNION ALL
SELECT SYMBOL, 'bottom', TITLE, CONTENT, PUBLISHED_AT, SENTIMENT_SCORE FROM (
    SELECT *, rank() OVER (PARTITION BY SYMBOL ORDER BY SENTIMENT_SCORE ASC) AS rk FROM r) WHERE rk <= 3
