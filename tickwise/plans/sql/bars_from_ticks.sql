-- bars from ticks
WITH prints AS (SELECT DISTINCT * FROM price_ticks),
p AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket FROM prints WHERE price IS NOT NULL)
SELECT symbol, bucket AS TS, arg_min(price, (ts, trade_id)) AS OPEN, max(price) AS HIGH, min(price) AS LOW,
       arg_max(price, (ts, trade_id)) AS CLOSE, CAST(sum(coalesce(size, 0)) AS BIGINT) AS VOLUME, count(*) AS TRADES
FROM p GROUP BY symbol, bucket
