-- abnormal returns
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
days AS (SELECT DAY, lag(DAY) OVER (ORDER BY DAY) AS BEFORE FROM (SELECT DISTINCT DAY FROM dret)),
taken AS (SELECT SYMBOL, d.DAY, RETURN FROM dret d JOIN days ON d.DAY = days.DAY AND d.PREV_DAY = days.BEFORE),
m AS (SELECT *, avg(RETURN) OVER (PARTITION BY DAY) AS MARKET_RETURN FROM taken),
fit AS (SELECT SYMBOL, regr_slope(RETURN, MARKET_RETURN) AS BETA, regr_intercept(RETURN, MARKET_RETURN) AS ALPHA
        FROM m GROUP BY SYMBOL HAVING count(*) >= 20 AND min(MARKET_RETURN) < max(MARKET_RETURN))
SELECT m.SYMBOL, DAY, RETURN, MARKET_RETURN, round(ALPHA, 12) AS ALPHA, round(BETA, 12) AS BETA,
       round(RETURN - ALPHA - BETA * MARKET_RETURN, 12) AS ABNORMAL_RETURN
FROM m LEFT JOIN fit ON m.SYMBOL = fit.SYMBOL
