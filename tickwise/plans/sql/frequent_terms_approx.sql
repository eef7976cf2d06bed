-- frequent terms approx
WITH t AS (
    SELECT unnest(list_transform(list_filter(string_split_regex(CONTENT, '\s+'), lambda x: x <> ''),
        lambda t: lower(CASE WHEN regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') = '' THEN t
                        ELSE regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g') END))) AS TERM
    FROM news_articles WHERE CONTENT IS NOT NULL),
c AS (SELECT TERM, count(*) AS ESTIMATE FROM t GROUP BY TERM)
SELECT TERM, ESTIMATE FROM c WHERE ESTIMATE > 0.001 * (SELECT count(*) FROM t)
