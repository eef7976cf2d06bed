-- rank correlation of signals known at the open with the return of the session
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
news AS (SELECT SYMBOL, CAST(timezone('America/New_York', PUBLISHED_AT) AS DATE) AS D, SENTIMENT_SCORE AS S
         FROM news_articles_sentiment WHERE SENTIMENT_SCORE IS NOT NULL AND CAST(SENTIMENT_SCORE AS VARCHAR) <> 'nan'),
tone AS (SELECT r.SYMBOL, r.DAY, avg(S) AS V FROM dret r JOIN news n ON n.SYMBOL = r.SYMBOL AND n.D >= r.PREV_DAY AND n.D < r.DAY GROUP BY 1, 2),
steps AS (SELECT SYMBOL, CAST(TS AS DATE) AS DAY, ln(CLOSE / lag(CLOSE) OVER (PARTITION BY SYMBOL, CAST(TS AS DATE) ORDER BY TS)) AS L FROM clean),
vol AS (SELECT SYMBOL, DAY, sqrt(sum(L * L)) AS V FROM steps GROUP BY 1, 2 HAVING count(L) > 0),
days AS (SELECT DAY, lag(DAY) OVER (ORDER BY DAY) AS BEFORE FROM (SELECT DISTINCT DAY FROM dret)),
used AS (SELECT r.* FROM dret r JOIN days d ON r.DAY = d.DAY AND r.PREV_DAY = d.BEFORE),
vals AS (
    SELECT 'news' AS SIGNAL, u.DAY, u.INTRADAY_RETURN AS T, t.V FROM used u JOIN tone t USING (SYMBOL, DAY)
    UNION ALL SELECT 'gap', DAY, INTRADAY_RETURN, GAP_RETURN FROM used
    UNION ALL SELECT 'momentum', u.DAY, u.INTRADAY_RETURN, p.RETURN FROM used u JOIN dret p ON p.SYMBOL = u.SYMBOL AND p.DAY = u.PREV_DAY
    UNION ALL SELECT 'volatility', u.DAY, u.INTRADAY_RETURN, v.V FROM used u JOIN vol v ON v.SYMBOL = u.SYMBOL AND v.DAY = u.PREV_DAY),
rounded AS (SELECT SIGNAL, DAY, round(T, 12) AS T, round(V, 12) AS V FROM vals WHERE V IS NOT NULL),
ranked AS (
    SELECT SIGNAL, DAY,
           rank() OVER (PARTITION BY SIGNAL, DAY ORDER BY T) + (count(*) OVER (PARTITION BY SIGNAL, DAY, T) - 1) / 2.0 AS RT,
           rank() OVER (PARTITION BY SIGNAL, DAY ORDER BY V) + (count(*) OVER (PARTITION BY SIGNAL, DAY, V) - 1) / 2.0 AS RV
    FROM rounded),
ic AS (SELECT SIGNAL, DAY, corr(RV, RT) AS C FROM ranked GROUP BY 1, 2 HAVING count(*) >= 3 AND min(RV) < max(RV) AND min(RT) < max(RT)),
judged AS (SELECT SIGNAL, count(*) AS DAYS, round(avg(C), 12) AS M, round(stddev_samp(C), 12) AS S FROM ic GROUP BY 1)
SELECT n.SIGNAL, coalesce(DAYS, 0) AS DAYS, M AS MEAN_IC, S AS STD_IC, M / nullif(S, 0) * sqrt(DAYS) AS T_STAT
FROM (VALUES ('news'), ('gap'), ('momentum'), ('volatility')) n(SIGNAL) LEFT JOIN judged j ON j.SIGNAL = n.SIGNAL
