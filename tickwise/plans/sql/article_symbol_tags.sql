-- article symbol tags
WITH active AS (
    SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS SYMBOL,
           bool_or(active) AS ACTIVE, count(*) AS ENTRIES,
           arg_min(company, (added_at, company)) FILTER (WHERE company IS NOT NULL) AS COMPANY
    FROM watchlist GROUP BY 1),
cand AS (SELECT SYMBOL FROM active WHERE ACTIVE),  -- letters and digits only, so each mention is one piece of text
a AS (SELECT DISTINCT RAW, URL, TITLE, DESCRIPTION, CONTENT FROM news_articles),
p AS (SELECT RAW, unnest(list_concat(coalesce(string_split_regex(TITLE, '[^\p{L}\p{Nd}]+'), []),
                                     coalesce(string_split_regex(DESCRIPTION, '[^\p{L}\p{Nd}]+'), []),
                                     coalesce(string_split_regex(CONTENT, '[^\p{L}\p{Nd}]+'), []))) AS piece
      FROM a),
hits AS (SELECT RAW, piece AS SYMBOL, count(*) AS MENTIONS FROM p JOIN cand ON p.piece = cand.SYMBOL GROUP BY 1, 2)
SELECT h.RAW, h.SYMBOL, a.URL, a.TITLE, h.MENTIONS FROM hits h JOIN a ON a.RAW = h.RAW
