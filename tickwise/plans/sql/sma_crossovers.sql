-- sma crossovers
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
s AS (
    SELECT SYMBOL, TS,
           CASE WHEN count(*) OVER wf = 20 THEN avg(CLOSE) OVER wf END AS SMA_FAST,
           CASE WHEN count(*) OVER ws = 50 THEN avg(CLOSE) OVER ws END AS SMA_SLOW
    FROM clean
    WINDOW wf AS (PARTITION BY SYMBOL ORDER BY TS ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
           ws AS (PARTITION BY SYMBOL ORDER BY TS ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)),
l AS (
    SELECT *, lag(SMA_FAST) OVER w AS pf, lag(SMA_SLOW) OVER w AS ps
    FROM s WINDOW w AS (PARTITION BY SYMBOL ORDER BY TS))
SELECT SYMBOL, TS,
       CASE WHEN pf <= ps AND SMA_FAST > SMA_SLOW THEN 'up' ELSE 'down' END AS DIRECTION, SMA_FAST, SMA_SLOW
FROM l
WHERE SMA_FAST IS NOT NULL AND SMA_SLOW IS NOT NULL AND pf IS NOT NULL AND ps IS NOT NULL
  AND ((pf <= ps AND SMA_FAST > SMA_SLOW) OR (pf >= ps AND SMA_FAST < SMA_SLOW))
