-- bar gaps
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
r AS (SELECT SYMBOL, CAST(TS AS DATE) AS DAY, (hour(TS) * 60 + minute(TS) - 570) // 5 AS slot
      FROM clean
      WHERE hour(TS) * 60 + minute(TS) BETWEEN 570 AND 955 AND minute(TS) % 5 = 0 AND second(TS) = 0),
f AS (SELECT SYMBOL, DAY, list(slot) AS filled FROM r GROUP BY 1, 2),
s AS (SELECT f.SYMBOL, f.DAY, g.slot, list_contains(f.filled, g.slot) AS has
      FROM f, range(0, 78) AS g(slot)),
islands AS (SELECT *, slot - row_number() OVER (PARTITION BY SYMBOL, DAY, has ORDER BY slot) AS grp FROM s),
runs AS (SELECT *, CASE WHEN NOT has THEN count(*) OVER (PARTITION BY SYMBOL, DAY, has, grp) ELSE 0 END AS runlen
         FROM islands)
SELECT SYMBOL, DAY, count(*) FILTER (WHERE has) AS BARS, count(*) FILTER (WHERE NOT has) AS MISSING,
       CAST(DAY AS TIMESTAMP) + to_minutes(CAST(570 + 5 * min(slot) FILTER (WHERE NOT has) AS BIGINT)) AS FIRST_MISSING,
       CAST(max(runlen) AS BIGINT) AS LONGEST_RUN
FROM runs GROUP BY SYMBOL, DAY
