-- bar return anomalies
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
b AS (SELECT SYMBOL, TS, CLOSE / OPEN - 1 AS RET FROM clean),
s AS (SELECT SYMBOL, count(*) AS n, avg(RET) AS m, stddev_samp(RET) AS sd FROM b GROUP BY SYMBOL)
SELECT b.SYMBOL, b.TS, b.RET, (b.RET - s.m) / s.sd AS Z
FROM b JOIN s ON b.SYMBOL = s.SYMBOL
WHERE s.n >= 2 AND s.sd > 0 AND abs((b.RET - s.m) / s.sd) > 4
