-- export basic features
WITH pf AS (
    SELECT SYMBOL,
           coalesce(avg(CASE WHEN OPEN IS NULL OR CLOSE IS NULL OR (CAST(OPEN AS VARCHAR) = 'nan') OR (CAST(CLOSE AS VARCHAR) = 'nan') OR OPEN = 0 THEN NULL
            ELSE (CLOSE - OPEN) / OPEN END), 0.0) AS AVG_DAILY_RETURN,
           max(CASE WHEN OPEN IS NULL OR CLOSE IS NULL OR (CAST(OPEN AS VARCHAR) = 'nan') OR (CAST(CLOSE AS VARCHAR) = 'nan') OR OPEN = 0 THEN NULL
            ELSE (CLOSE - OPEN) / OPEN END) AS MAX_DAILY_RETURN,
           min(CASE WHEN OPEN IS NULL OR CLOSE IS NULL OR (CAST(OPEN AS VARCHAR) = 'nan') OR (CAST(CLOSE AS VARCHAR) = 'nan') OR OPEN = 0 THEN NULL
            ELSE (CLOSE - OPEN) / OPEN END) AS MIN_DAILY_RETURN,
           CASE WHEN CAST(arg_max_null(CLOSE, TS) AS VARCHAR) = 'nan' THEN NULL ELSE arg_max_null(CLOSE, TS) END AS LAST_CLOSE_PRICE
    FROM stock_prices GROUP BY SYMBOL),
sf AS (
    SELECT SYMBOL, coalesce(avg(SENTIMENT_SCORE), 0.0) AS AVG_SENTIMENT
    FROM news_articles_sentiment GROUP BY SYMBOL)
SELECT pf.SYMBOL, pf.AVG_DAILY_RETURN, sf.AVG_SENTIMENT FROM pf LEFT JOIN sf ON pf.SYMBOL = sf.SYMBOL
