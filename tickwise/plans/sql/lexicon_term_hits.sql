-- lexicon term hits
WITH t AS (
    SELECT row_number() OVER () AS rid, unnest(list_transform(list_filter(string_split_regex(CONTENT, '\s+'), lambda x: x <> ''),
        lambda t: lower(CASE WHEN regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') = '' THEN t
                        ELSE regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') END))) AS term
    FROM news_articles WHERE length(CONTENT) > 0),
h AS (SELECT term, count(*) AS hits, count(DISTINCT rid) AS arts FROM t GROUP BY term)
SELECT x.term, x.valence, coalesce(h.hits, 0) AS HITS, coalesce(h.arts, 0) AS ARTICLES
FROM sentiment_lexicon x LEFT JOIN h ON x.term = h.term
