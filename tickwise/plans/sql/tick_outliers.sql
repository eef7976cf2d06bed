-- tick outliers
WITH prints AS (SELECT DISTINCT * FROM price_ticks),
p AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS w FROM prints WHERE price IS NOT NULL),
m AS (SELECT symbol, w, quantile_cont(price, 0.5) AS MEDIAN FROM p WHERE price > 0 GROUP BY 1, 2)
SELECT trade_id, p.symbol, ts, price, MEDIAN, price / MEDIAN AS RATIO
FROM p JOIN m ON p.symbol = m.symbol AND p.w = m.w
WHERE price / MEDIAN < 0.5 OR price / MEDIAN > 2.0
