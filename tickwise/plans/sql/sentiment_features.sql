-- sentiment features
SELECT SYMBOL, coalesce(avg(SENTIMENT_SCORE), 0.0) AS AVG_SENTIMENT FROM news_articles_sentiment GROUP BY SYMBOL
