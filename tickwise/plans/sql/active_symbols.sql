-- active symbols
WITH active AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS SYMBOL,
           bool_or(active) AS ACTIVE, count(*) AS ENTRIES,
           arg_min(company, (added_at, company)) FILTER (WHERE company IS NOT NULL) AS COMPANY
    FROM watchlist GROUP BY 1)
SELECT * FROM active
