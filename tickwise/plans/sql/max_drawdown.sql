-- max drawdown
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
p AS (
    SELECT SYMBOL, TS, CLOSE, max(CLOSE) OVER (PARTITION BY SYMBOL ORDER BY TS
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM clean),
d AS (SELECT *, CLOSE / peak - 1 AS dd FROM p),
t AS (SELECT SYMBOL, arg_min(TS, (dd, TS)) AS TROUGH_TS, min(dd) AS MAX_DRAWDOWN, arg_min(peak, (dd, TS)) AS pk
      FROM d GROUP BY SYMBOL)
SELECT t.SYMBOL, t.MAX_DRAWDOWN, min(c.TS) AS PEAK_TS, t.TROUGH_TS
FROM t JOIN clean c ON c.SYMBOL = t.SYMBOL AND c.TS <= t.TROUGH_TS AND c.CLOSE = t.pk
GROUP BY t.SYMBOL, t.MAX_DRAWDOWN, t.TROUGH_TS
