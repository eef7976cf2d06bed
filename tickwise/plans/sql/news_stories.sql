-- stories: articles linked by chains of near-equal contents, compared pair by pair
WITH RECURSIVE a AS (SELECT DISTINCT RAW, SOURCE, PUBLISHED_AT, CONTENT FROM news_articles),
toks AS (SELECT *, list_filter(regexp_split_to_array(lower(CONTENT), '\s+'), lambda t: t <> '') AS T FROM a),
sets AS (
    SELECT RAW, list_distinct(list_transform(range(1, len(T) - 1), lambda i: T[i] || ' ' || T[i + 1] || ' ' || T[i + 2])) AS S
    FROM toks WHERE len(T) >= 3),
contents AS (SELECT S, min(RAW) AS R FROM (SELECT RAW, list_sort(S) AS S FROM sets) GROUP BY S),
same AS (SELECT s.RAW, c.R FROM sets s JOIN contents c ON list_sort(s.S) = c.S),
links AS (
    SELECT x.R AS A, y.R AS B FROM contents x JOIN contents y
        ON least(len(x.S), len(y.S)) >= 0.8 * greatest(len(x.S), len(y.S))
    WHERE len(list_intersect(x.S, y.S)) >= 0.8 * (len(x.S) + len(y.S) - len(list_intersect(x.S, y.S)))),
reach AS (SELECT R AS A, R AS B FROM contents UNION SELECT r.A, l.B FROM reach r JOIN links l ON l.A = r.B),
story AS (SELECT A AS R, min(B) AS G FROM reach GROUP BY A),
rows AS (SELECT a.RAW, a.SOURCE, a.PUBLISHED_AT, coalesce(s.G, a.RAW) AS G FROM a LEFT JOIN same m ON m.RAW = a.RAW LEFT JOIN story s ON s.R = m.R),
led AS (
    SELECT *, first_value(RAW) OVER w AS FIRST_RAW, first_value(SOURCE) OVER w AS FIRST_SOURCE, first_value(PUBLISHED_AT) OVER w AS P,
           count(*) OVER (PARTITION BY G) AS ARTICLES
    FROM rows WINDOW w AS (PARTITION BY G ORDER BY PUBLISHED_AT NULLS LAST, RAW))
SELECT RAW, SOURCE, PUBLISHED_AT, FIRST_RAW, FIRST_SOURCE, ARTICLES, date_diff('microsecond', P, PUBLISHED_AT) / 1e6 AS DELAY_SECONDS FROM led
