-- alerts on moves after news
WITH prints AS (SELECT DISTINCT * FROM price_ticks),
p AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM prints WHERE price IS NOT NULL),
kept AS (SELECT * FROM p WHERE received_at <= bucket + INTERVAL 15 MINUTE),
bars AS (SELECT symbol, bucket AS TS, arg_min(price, (ts, trade_id)) AS OPEN, arg_max(price, (ts, trade_id)) AS CLOSE
         FROM kept GROUP BY symbol, bucket),
news AS (SELECT DISTINCT *, timezone('America/New_York', PUBLISHED_AT) AS told FROM news_articles_sentiment)
SELECT bars.symbol, TS, CLOSE / OPEN - 1 AS MOVE, count(*) AS ARTICLES,
       avg(SENTIMENT_SCORE) FILTER (CAST(SENTIMENT_SCORE AS VARCHAR) <> 'nan') AS AVG_SENTIMENT
FROM bars JOIN news ON news.SYMBOL = bars.symbol AND told > TS - INTERVAL 60 MINUTE AND told <= TS
WHERE OPEN > 0 AND abs(CLOSE / OPEN - 1) >= 0.005 AND CLOSE / OPEN BETWEEN 0.5 AND 2.0
GROUP BY bars.symbol, TS, CLOSE / OPEN
