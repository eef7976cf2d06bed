-- news price reaction
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
b AS (SELECT SYMBOL, TS, CLOSE, TS + INTERVAL 5 MINUTE AS END_TS FROM clean),
n AS (SELECT DISTINCT TITLE, CONTENT, PUBLISHED_AT, SYMBOL, SENTIMENT_SCORE,
             CAST(timezone('America/New_York', PUBLISHED_AT) AS TIMESTAMP) AS t
      FROM news_articles_sentiment WHERE SYMBOL IS NOT NULL AND PUBLISHED_AT IS NOT NULL),
base AS (SELECT n.*, b.TS AS BASE_TS, b.CLOSE AS BASE_CLOSE
         FROM n ASOF LEFT JOIN b ON n.SYMBOL = b.SYMBOL AND n.t >= b.END_TS),
aft AS (SELECT base.*, b.TS AS A_TS, b.CLOSE AS A_CLOSE
        FROM base ASOF LEFT JOIN b ON base.SYMBOL = b.SYMBOL AND base.t + INTERVAL 30 MINUTE >= b.END_TS)
SELECT TITLE, CONTENT, PUBLISHED_AT, SYMBOL, SENTIMENT_SCORE, BASE_TS, BASE_CLOSE,
       CASE WHEN BASE_TS IS NOT NULL THEN A_TS END AS AFTER_TS,
       CASE WHEN BASE_TS IS NOT NULL THEN A_CLOSE END AS AFTER_CLOSE,
       CASE WHEN BASE_TS IS NOT NULL THEN A_CLOSE / BASE_CLOSE - 1 END AS REACTION
FROM aft
