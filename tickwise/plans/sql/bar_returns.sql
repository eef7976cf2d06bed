-- bar returns
SELECT *, CASE WHEN OPEN IS NULL OR CLOSE IS NULL OR (CAST(OPEN AS VARCHAR) = 'nan') OR (CAST(CLOSE AS VARCHAR) = 'nan') OR OPEN = 0 THEN NULL
            ELSE (CLOSE - OPEN) / OPEN END AS DAILY_RETURN FROM stock_prices
