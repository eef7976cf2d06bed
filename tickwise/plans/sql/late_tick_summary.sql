-- late tick summary
WITH prints AS (SELECT DISTINCT * FROM price_ticks),
d AS (SELECT symbol, CAST(ts AS DATE) AS DAY, date_diff('microsecond', ts, received_at) / 1e6 AS delay FROM prints)
SELECT symbol, DAY, count(*) AS TICKS, count(*) FILTER (WHERE delay > 60) AS LATE_TICKS,
       max(delay) AS MAX_DELAY_SECONDS, count(*) FILTER (WHERE delay > 60) / count(*) AS P_LATE
FROM d GROUP BY 1, 2
