-- vwap daily
WITH prints AS (SELECT DISTINCT * FROM price_ticks)
SELECT symbol, CAST(ts AS DATE) AS DAY, count(*) AS TRADES, CAST(sum(size) AS BIGINT) AS VOLUME,
       sum(price * size) / sum(size) AS VWAP
FROM prints WHERE price > 0 AND size > 0 GROUP BY 1, 2
