-- words of news and the market-adjusted return of the session after it
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
daily AS (
    SELECT SYMBOL, CAST(TS AS DATE) AS DAY,
           arg_min(OPEN, TS) AS OPEN, max(HIGH) AS HIGH, min(LOW) AS LOW, arg_max(CLOSE, TS) AS CLOSE,
           CAST(sum(VOLUME) AS BIGINT) AS VOLUME, count(*) AS BARS
    FROM clean GROUP BY SYMBOL, CAST(TS AS DATE)),
dret AS (
    SELECT SYMBOL, DAY, lag(DAY) OVER w AS PREV_DAY,
           CLOSE / lag(CLOSE) OVER w - 1 AS RETURN,
           OPEN / lag(CLOSE) OVER w - 1 AS GAP_RETURN,
           CLOSE / OPEN - 1 AS INTRADAY_RETURN
    FROM daily WINDOW w AS (PARTITION BY SYMBOL ORDER BY DAY)),
moves AS (SELECT *, INTRADAY_RETURN - avg(INTRADAY_RETURN) OVER (PARTITION BY DAY) AS MOVE FROM dret),
news AS (SELECT DISTINCT TITLE, CONTENT, PUBLISHED_AT, SYMBOL FROM news_articles_sentiment),
events AS (
    SELECT row_number() OVER () AS ID, MOVE, coalesce(TITLE, '') || ' ' || coalesce(CONTENT, '') AS TXT
    FROM news n JOIN moves m ON m.SYMBOL = n.SYMBOL AND CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) >= m.PREV_DAY
        AND CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) < m.DAY),
toks AS (SELECT ID, MOVE, unnest(regexp_split_to_array(TXT, '\s+')) AS T FROM events),
words AS (
    SELECT DISTINCT ID, MOVE, lower(CASE WHEN regexp_matches(T, '[\p{L}\p{Nd}]')
        THEN regexp_replace(regexp_replace(T, '^[^\p{L}\p{Nd}]+', ''), '[^\p{L}\p{Nd}]+$', '') ELSE T END) AS WORD
    FROM toks WHERE T <> ''),
frequent AS (SELECT WORD FROM words GROUP BY WORD HAVING count(*) >= 20 AND (SELECT count(*) FROM events) - count(*) >= 20),
sides AS (
    SELECT f.WORD, e.MOVE, w.ID IS NOT NULL AS HAS
    FROM frequent f CROSS JOIN events e LEFT JOIN words w ON w.ID = e.ID AND w.WORD = f.WORD),
stats AS (
    SELECT WORD, count(*) FILTER (HAS) AS EVENTS, round(avg(MOVE) FILTER (HAS) - avg(MOVE) FILTER (NOT HAS), 12) AS EFFECT,
           round(sqrt(var_samp(MOVE) FILTER (HAS) / count(*) FILTER (HAS) + var_samp(MOVE) FILTER (NOT HAS) / count(*) FILTER (NOT HAS)), 12) AS S
    FROM sides GROUP BY WORD)
SELECT WORD, EVENTS, EFFECT, EFFECT / nullif(S, 0) AS T_STAT FROM stats
