-- price series key
WITH r AS (SELECT DISTINCT response_id, body FROM price_responses)
SELECT response_id, list_filter(json_keys(body), lambda k: contains(k, 'Time Series'))[1] AS SERIES_KEY
FROM r WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
