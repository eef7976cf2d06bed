-- conflicting price bars
WITH tuples AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME, count(*) AS n
    FROM stock_prices GROUP BY ALL)
SELECT SYMBOL, TS, count(*) AS VERSIONS, CAST(sum(n) AS BIGINT) AS ROWS,
       min(CASE WHEN (CAST(CLOSE AS VARCHAR) = 'nan') THEN NULL ELSE CLOSE END) AS CLOSE_MIN,
       max(CASE WHEN (CAST(CLOSE AS VARCHAR) = 'nan') THEN NULL ELSE CLOSE END) AS CLOSE_MAX
FROM tuples GROUP BY SYMBOL, TS HAVING count(*) >= 2
