-- every clean bar with its past and next half hour and the news of the 24 hours before its end
WITH clean AS (
    SELECT SYMBOL, TS, OPEN, HIGH, LOW, CLOSE, VOLUME FROM (
        SELECT *, row_number() OVER (PARTITION BY SYMBOL, TS
                                     ORDER BY VOLUME DESC, HIGH DESC, LOW ASC, CLOSE DESC, OPEN DESC) AS rn
        FROM stock_prices
        WHERE NOT (CAST(OPEN AS VARCHAR) = 'nan') AND NOT (CAST(HIGH AS VARCHAR) = 'nan') AND NOT (CAST(LOW AS VARCHAR) = 'nan') AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')
          AND OPEN > 0 AND HIGH > 0 AND LOW > 0 AND CLOSE > 0)
    WHERE rn = 1),
b AS (SELECT SYMBOL, TS, CLOSE, CAST(TS AS DATE) AS DAY FROM clean),
prices AS (
    SELECT *, last_value(CLOSE) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 30 MINUTES PRECEDING) AS P,
           last_value(CLOSE) OVER (w RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 30 MINUTES FOLLOWING) AS F
    FROM b WINDOW w AS (PARTITION BY SYMBOL, DAY ORDER BY TS)),
news AS (
    SELECT SYMBOL, timezone('America/New_York', PUBLISHED_AT) AS A, CASE WHEN CAST(SENTIMENT_SCORE AS VARCHAR) <> 'nan' THEN SENTIMENT_SCORE END AS S
    FROM (SELECT DISTINCT TITLE, CONTENT, PUBLISHED_AT, SYMBOL, SENTIMENT_SCORE FROM news_articles_sentiment)),
told AS (
    SELECT b.SYMBOL, b.TS, count(*) AS N, avg(S) AS S FROM b JOIN news n ON n.SYMBOL = b.SYMBOL
        AND A > TS + INTERVAL 5 MINUTES - INTERVAL 24 HOURS AND A <= TS + INTERVAL 5 MINUTES
    GROUP BY 1, 2),
days AS (SELECT DAY, row_number() OVER (ORDER BY DAY DESC) <= count(*) OVER () // 5 AS NEWEST FROM (SELECT DISTINCT DAY FROM b))
SELECT p.SYMBOL, p.TS, p.CLOSE, p.CLOSE / P - 1 AS PAST_RETURN, coalesce(t.N, 0) AS ARTICLES, t.S AS AVG_SENTIMENT,
       F / p.CLOSE - 1 AS FUTURE_RETURN, CASE WHEN NEWEST THEN 'test' ELSE 'train' END AS SPLIT
FROM prices p JOIN days d USING (DAY) LEFT JOIN told t ON t.SYMBOL = p.SYMBOL AND t.TS = p.TS
