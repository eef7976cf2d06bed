-- news signal back-test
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
    FROM daily WINDOW w AS (PARTITION BY SYMBOL ORDER BY DAY)),
news AS (SELECT SYMBOL, CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) AS D, SENTIMENT_SCORE AS S
         FROM news_articles_sentiment WHERE SENTIMENT_SCORE IS NOT NULL AND CAST(SENTIMENT_SCORE AS VARCHAR) <> 'nan'),
held AS (SELECT r.SYMBOL, r.DAY, any_value(INTRADAY_RETURN) AS R, sign(round(avg(S), 12)) AS SIDE
         FROM dret r LEFT JOIN news n ON n.SYMBOL = r.SYMBOL AND n.D >= r.PREV_DAY AND n.D < r.DAY GROUP BY 1, 2),
days AS (SELECT DAY, count(*) FILTER (SIDE > 0) AS LONGS, count(*) FILTER (SIDE < 0) AS SHORTS,
                coalesce(avg(SIDE * R) FILTER (SIDE <> 0), 0.0) AS DAY_RETURN FROM held GROUP BY DAY)
SELECT *, product(1 + DAY_RETURN) OVER (ORDER BY DAY) AS EQUITY FROM days
