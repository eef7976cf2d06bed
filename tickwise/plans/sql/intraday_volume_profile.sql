-- intraday volume profile
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
c AS (SELECT *, CAST(TS AS DATE) AS DAY FROM clean),
t AS (SELECT SYMBOL, DAY, sum(VOLUME) AS total FROM c GROUP BY 1, 2)
SELECT strftime(c.TS, '%H:%M') AS SLOT, count(*) AS BARS,
       avg(CASE WHEN t.total > 0 THEN c.VOLUME / t.total END) AS AVG_SHARE,
       avg(c.CLOSE / c.OPEN - 1) AS AVG_RETURN
FROM c JOIN t ON c.SYMBOL = t.SYMBOL AND c.DAY = t.DAY GROUP BY 1
