-- article sentiment
WITH texts AS (
    SELECT DISTINCT CONTENT FROM news_articles WHERE length(CONTENT) > 0),
toks AS (
    SELECT CONTENT, list_filter(string_split_regex(CONTENT, '\s+'), lambda x: x <> '') AS raw_toks
    FROM texts),
stripped AS (
    SELECT CONTENT,
           list_transform(raw_toks, lambda t: CASE WHEN regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') = ''
                                              THEN t ELSE regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') END) AS st
    FROM toks),
lowered AS (
    SELECT CONTENT, st, list_transform(st, lambda t: lower(t)) AS lo FROM stripped),
ctx AS (
    SELECT CONTENT, st, lo, coalesce(list_position(lo, 'but'), 0) AS fc,
           regexp_matches(CONTENT, '\p{Ll}') AS has_lower,
           least(length(CONTENT) - length(replace(CONTENT, '!', '')), 4) AS bang
    FROM lowered),
tok AS (
    SELECT CONTENT, fc, has_lower, bang, i, st[i] AS s, lo[i] AS l,
           CASE WHEN i > 1 THEN lo[i - 1] END AS p1,
           CASE WHEN i > 2 THEN lo[i - 2] END AS p2,
           CASE WHEN i > 3 THEN lo[i - 3] END AS p3
    FROM ctx, range(1, len(lo) + 1) AS r(i)),
hits AS (
    SELECT t.CONTENT, t.bang,
           (x.valence + sign(x.valence) * (
                CASE WHEN t.has_lower AND regexp_matches(t.s, '^\p{Lu}+$') THEN 0.733 ELSE 0.0 END
              + CASE WHEN t.p1 IN ('very','extremely','sharply','strongly') THEN 0.293
                     WHEN t.p1 IN ('slightly','somewhat','marginally') THEN -0.293 ELSE 0.0 END
              + CASE WHEN t.p2 IN ('very','extremely','sharply','strongly') THEN 0.293 * 0.95
                     WHEN t.p2 IN ('slightly','somewhat','marginally') THEN -0.293 * 0.95 ELSE 0.0 END
              + CASE WHEN t.p3 IN ('very','extremely','sharply','strongly') THEN 0.293 * 0.9
                     WHEN t.p3 IN ('slightly','somewhat','marginally') THEN -0.293 * 0.9 ELSE 0.0 END))
           * pow(-0.74, (CASE WHEN t.p1 IN ('not','never','no') THEN 1 ELSE 0 END
                        + CASE WHEN t.p2 IN ('not','never','no') THEN 1 ELSE 0 END
                        + CASE WHEN t.p3 IN ('not','never','no') THEN 1 ELSE 0 END))
           * CASE WHEN t.fc = 0 THEN 1.0 WHEN t.i < t.fc THEN 0.5 WHEN t.i > t.fc THEN 1.5 ELSE 1.0 END AS v
    FROM tok t JOIN sentiment_lexicon x ON t.l = x.term),
sums AS (
    SELECT CONTENT, round(sum(v), 9) AS s, max(bang) AS bang FROM hits GROUP BY CONTENT),
scores AS (
    SELECT CONTENT, round((s + sign(s) * 0.292 * bang) / sqrt((s + sign(s) * 0.292 * bang) ^ 2 + 15), 4) AS SENTIMENT_SCORE
    FROM sums),
scored AS (
    SELECT a.*, coalesce(sc.SENTIMENT_SCORE, 0.0) AS SENTIMENT_SCORE
    FROM news_articles a LEFT JOIN scores sc ON a.CONTENT = sc.CONTENT)
SELECT * FROM scored
