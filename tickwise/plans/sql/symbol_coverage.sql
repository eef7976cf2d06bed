-- symbol coverage
WITH active AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS SYMBOL,
           bool_or(active) AS ACTIVE, count(*) AS ENTRIES,
           arg_min(company, (added_at, company)) FILTER (WHERE company IS NOT NULL) AS COMPANY
    FROM watchlist GROUP BY 1),
syms AS (SELECT SYMBOL FROM active UNION SELECT SYMBOL FROM stock_prices WHERE SYMBOL IS NOT NULL
         UNION SELECT SYMBOL FROM news_articles_sentiment WHERE SYMBOL IS NOT NULL),
b AS (SELECT SYMBOL, count(*) AS n FROM stock_prices GROUP BY 1),
a AS (SELECT SYMBOL, count(*) AS n FROM news_articles_sentiment GROUP BY 1)
SELECT s.SYMBOL, w.SYMBOL IS NOT NULL AS ON_WATCHLIST, w.ACTIVE,
       coalesce(b.n, 0) AS BARS, coalesce(a.n, 0) AS ARTICLES
FROM syms s LEFT JOIN active w ON s.SYMBOL = w.SYMBOL LEFT JOIN b ON s.SYMBOL = b.SYMBOL
LEFT JOIN a ON s.SYMBOL = a.SYMBOL
