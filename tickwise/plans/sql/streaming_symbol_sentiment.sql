-- streaming symbol sentiment
SELECT SYMBOL, coalesce(avg(SENTIMENT_SCORE), 0.0) AS AVG_SENTIMENT, count(*) AS ARTICLES
FROM news_articles_sentiment GROUP BY SYMBOL
