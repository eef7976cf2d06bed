-- daily features
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
daily AS (
    SELECT SYMBOL, CAST(TS AS DATE) AS DAY,
           arg_min(OPEN, TS) AS OPEN, max(HIGH) AS HIGH, min(LOW) AS LOW, arg_max(CLOSE, TS) AS CLOSE,
           CAST(sum(VOLUME) AS BIGINT) AS VOLUME, count(*) AS BARS
    FROM clean GROUP BY SYMBOL, CAST(TS AS DATE)),
dret AS (
    SELECT SYMBOL, DAY, lag(DAY) OVER w AS PREV_DAY,
           CLOSE / lag(CLOSE) OVER w - 1 AS RETURN,
           OPEN / lag(CLOSE) OVER w - 1 AS GAP_RETURN,
           CLOSE / OPEN - 1 AS INTRADAY_RETURN
    FROM daily WINDOW w AS (PARTITION BY SYMBOL ORDER BY DAY)), dsent AS (
    SELECT SYMBOL, CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) AS DAY,
           count(*) AS ARTICLES, count(SENTIMENT_SCORE) AS SCORED, avg(SENTIMENT_SCORE) AS AVG_SENTIMENT
    FROM news_articles_sentiment
    WHERE SYMBOL IS NOT NULL AND PUBLISHED_AT IS NOT NULL
    GROUP BY 1, 2)
SELECT r.SYMBOL, r.DAY, r.RETURN, r.INTRADAY_RETURN, s.AVG_SENTIMENT, coalesce(s.ARTICLES, 0) AS ARTICLES
FROM dret r LEFT JOIN dsent s ON r.SYMBOL = s.SYMBOL AND r.DAY = s.DAY
