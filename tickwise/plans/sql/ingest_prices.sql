-- ingest prices
WITH active AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS SYMBOL,
           bool_or(active) AS ACTIVE, count(*) AS ENTRIES,
           arg_min(company, (added_at, company)) FILTER (WHERE company IS NOT NULL) AS COMPANY
    FROM watchlist GROUP BY 1),
r AS (SELECT DISTINCT * FROM price_responses WHERE upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) IN (SELECT SYMBOL FROM active WHERE ACTIVE)),
ok AS (SELECT *, list_filter(json_keys(body), lambda k: contains(k, 'Time Series'))[1] AS sk
       FROM r WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'),
ser AS (SELECT response_id, symbol, json_extract(body, '$."' || sk || '"') AS s FROM ok WHERE sk IS NOT NULL),
ent AS (SELECT response_id, symbol, s, unnest(json_keys(s)) AS k FROM ser WHERE json_type(s) = 'OBJECT'),
v AS (SELECT response_id, symbol, k, json_extract(s, '$."' || k || '"') AS bar FROM ent),
f AS (SELECT response_id, symbol, k, bar,
             json_type(bar, '$."1. open"') AS t1, json_extract_string(bar, '$."1. open"') AS v1,
             json_type(bar, '$."2. high"') AS t2, json_extract_string(bar, '$."2. high"') AS v2,
             json_type(bar, '$."3. low"') AS t3, json_extract_string(bar, '$."3. low"') AS v3,
             json_type(bar, '$."4. close"') AS t4, json_extract_string(bar, '$."4. close"') AS v4,
             json_type(bar, '$."5. volume"') AS t5, json_extract_string(bar, '$."5. volume"') AS v5
      FROM v WHERE json_type(bar) = 'OBJECT'
        AND regexp_full_match(k, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(k, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
g AS (SELECT * FROM f
      WHERE coalesce(t1, '') <> 'NULL' AND coalesce(t2, '') <> 'NULL' AND coalesce(t3, '') <> 'NULL'
        AND coalesce(t4, '') <> 'NULL' AND coalesce(t5, '') <> 'NULL'
        AND (t1 IS NULL OR regexp_full_match(v1, '[+-]?(\d+(\.\d*)?|\.\d+)') OR lower(v1) = 'nan')
        AND (t2 IS NULL OR regexp_full_match(v2, '[+-]?(\d+(\.\d*)?|\.\d+)') OR lower(v2) = 'nan')
        AND (t3 IS NULL OR regexp_full_match(v3, '[+-]?(\d+(\.\d*)?|\.\d+)') OR lower(v3) = 'nan')
        AND (t4 IS NULL OR regexp_full_match(v4, '[+-]?(\d+(\.\d*)?|\.\d+)') OR lower(v4) = 'nan')
        AND (t5 IS NULL OR (regexp_full_match(v5, '[+-]?\d+') AND TRY_CAST(v5 AS BIGINT) IS NOT NULL))),
bars AS (SELECT response_id, symbol AS SYMBOL, CAST(try_strptime(k, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS TS,
       CASE WHEN t1 IS NULL THEN 0.0 WHEN lower(v1) = 'nan' THEN NULL ELSE CAST(v1 AS DOUBLE) END AS OPEN,
       CASE WHEN t2 IS NULL THEN 0.0 WHEN lower(v2) = 'nan' THEN NULL ELSE CAST(v2 AS DOUBLE) END AS HIGH,
       CASE WHEN t3 IS NULL THEN 0.0 WHEN lower(v3) = 'nan' THEN NULL ELSE CAST(v3 AS DOUBLE) END AS LOW,
       CASE WHEN t4 IS NULL THEN 0.0 WHEN lower(v4) = 'nan' THEN NULL ELSE CAST(v4 AS DOUBLE) END AS CLOSE,
       CASE WHEN t5 IS NULL THEN 0 ELSE CAST(v5 AS BIGINT) END AS VOLUME
FROM g)
SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM bars
