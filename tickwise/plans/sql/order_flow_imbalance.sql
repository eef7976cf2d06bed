-- order flow imbalance
WITH prints AS (SELECT DISTINCT * FROM price_ticks WHERE price IS NOT NULL),
p AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS w FROM prints),
m AS (SELECT symbol, w, quantile_cont(price, 0.5) AS median FROM p WHERE price > 0 GROUP BY 1, 2),
sane AS (SELECT p.* FROM p JOIN m ON p.symbol = m.symbol AND p.w = m.w
         WHERE price > 0 AND size > 0 AND price / median BETWEEN 0.5 AND 2.0),
moved AS (SELECT *, price - lag(price) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, trade_id) AS d FROM sane),
sided AS (SELECT *, last_value(CASE WHEN d <> 0 THEN sign(d) END IGNORE NULLS)
                    OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, trade_id) AS side FROM moved),
v AS (SELECT symbol, w AS TS, CAST(coalesce(sum(size) FILTER (side > 0), 0) AS BIGINT) AS BUY_VOLUME,
             CAST(coalesce(sum(size) FILTER (side < 0), 0) AS BIGINT) AS SELL_VOLUME,
             CAST(coalesce(sum(size) FILTER (side IS NULL), 0) AS BIGINT) AS UNSIGNED_VOLUME FROM sided GROUP BY 1, 2)
SELECT *, (BUY_VOLUME - SELL_VOLUME) / CAST(nullif(BUY_VOLUME + SELL_VOLUME, 0) AS DOUBLE) AS IMBALANCE FROM v
