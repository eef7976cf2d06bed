-- validate price bars
WITH flags AS (
    SELECT SYMBOL, TS,
           (CAST(OPEN AS VARCHAR) = 'nan') OR (CAST(HIGH AS VARCHAR) = 'nan') OR (CAST(LOW AS VARCHAR) = 'nan') OR (CAST(CLOSE AS VARCHAR) = 'nan') AS is_nan,
           (OPEN <= 0 AND NOT (CAST(OPEN AS VARCHAR) = 'nan')) OR (HIGH <= 0 AND NOT (CAST(HIGH AS VARCHAR) = 'nan'))
             OR (LOW <= 0 AND NOT (CAST(LOW AS VARCHAR) = 'nan')) OR (CLOSE <= 0 AND NOT (CAST(CLOSE AS VARCHAR) = 'nan')) AS non_pos,
           VOLUME < 0 AS neg_vol,
           HIGH < greatest(OPEN, HIGH, LOW, CLOSE) OR LOW > least(OPEN, HIGH, LOW, CLOSE) AS hl
    FROM stock_prices),
rules AS (
    SELECT SYMBOL, TS, 'nan' AS RULE FROM flags WHERE is_nan
    UNION ALL SELECT SYMBOL, TS, 'non_positive' FROM flags WHERE non_pos
    UNION ALL SELECT SYMBOL, TS, 'high_low' FROM flags WHERE hl AND NOT is_nan
    UNION ALL SELECT SYMBOL, TS, 'negative_volume' FROM flags WHERE neg_vol)
SELECT SYMBOL, TS, RULE, count(*) AS ROWS FROM rules GROUP BY ALL
