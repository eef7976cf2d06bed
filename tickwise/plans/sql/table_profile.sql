-- table profile
SELECT 'stock_prices' AS table_name, 'SYMBOL' AS column_name, count(*) AS ROWS, count(*) - count("SYMBOL") AS NULLS, count(DISTINCT "SYMBOL") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("SYMBOL")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("SYMBOL")) AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'TS' AS column_name, count(*) AS ROWS, count(*) - count("TS") AS NULLS, count(DISTINCT "TS") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'OPEN' AS column_name, count(*) AS ROWS, count(*) - count(CASE WHEN CAST("OPEN" AS VARCHAR) = 'nan' THEN NULL ELSE "OPEN" END) AS NULLS, count(DISTINCT CASE WHEN CAST("OPEN" AS VARCHAR) = 'nan' THEN NULL ELSE "OPEN" END) AS DISTINCT_VALUES, CAST(min(CASE WHEN CAST("OPEN" AS VARCHAR) = 'nan' THEN NULL ELSE "OPEN" END) AS DOUBLE) AS MIN_VALUE, CAST(max(CASE WHEN CAST("OPEN" AS VARCHAR) = 'nan' THEN NULL ELSE "OPEN" END) AS DOUBLE) AS MAX_VALUE, avg(CAST(CASE WHEN CAST("OPEN" AS VARCHAR) = 'nan' THEN NULL ELSE "OPEN" END AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'HIGH' AS column_name, count(*) AS ROWS, count(*) - count(CASE WHEN CAST("HIGH" AS VARCHAR) = 'nan' THEN NULL ELSE "HIGH" END) AS NULLS, count(DISTINCT CASE WHEN CAST("HIGH" AS VARCHAR) = 'nan' THEN NULL ELSE "HIGH" END) AS DISTINCT_VALUES, CAST(min(CASE WHEN CAST("HIGH" AS VARCHAR) = 'nan' THEN NULL ELSE "HIGH" END) AS DOUBLE) AS MIN_VALUE, CAST(max(CASE WHEN CAST("HIGH" AS VARCHAR) = 'nan' THEN NULL ELSE "HIGH" END) AS DOUBLE) AS MAX_VALUE, avg(CAST(CASE WHEN CAST("HIGH" AS VARCHAR) = 'nan' THEN NULL ELSE "HIGH" END AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'LOW' AS column_name, count(*) AS ROWS, count(*) - count(CASE WHEN CAST("LOW" AS VARCHAR) = 'nan' THEN NULL ELSE "LOW" END) AS NULLS, count(DISTINCT CASE WHEN CAST("LOW" AS VARCHAR) = 'nan' THEN NULL ELSE "LOW" END) AS DISTINCT_VALUES, CAST(min(CASE WHEN CAST("LOW" AS VARCHAR) = 'nan' THEN NULL ELSE "LOW" END) AS DOUBLE) AS MIN_VALUE, CAST(max(CASE WHEN CAST("LOW" AS VARCHAR) = 'nan' THEN NULL ELSE "LOW" END) AS DOUBLE) AS MAX_VALUE, avg(CAST(CASE WHEN CAST("LOW" AS VARCHAR) = 'nan' THEN NULL ELSE "LOW" END AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'CLOSE' AS column_name, count(*) AS ROWS, count(*) - count(CASE WHEN CAST("CLOSE" AS VARCHAR) = 'nan' THEN NULL ELSE "CLOSE" END) AS NULLS, count(DISTINCT CASE WHEN CAST("CLOSE" AS VARCHAR) = 'nan' THEN NULL ELSE "CLOSE" END) AS DISTINCT_VALUES, CAST(min(CASE WHEN CAST("CLOSE" AS VARCHAR) = 'nan' THEN NULL ELSE "CLOSE" END) AS DOUBLE) AS MIN_VALUE, CAST(max(CASE WHEN CAST("CLOSE" AS VARCHAR) = 'nan' THEN NULL ELSE "CLOSE" END) AS DOUBLE) AS MAX_VALUE, avg(CAST(CASE WHEN CAST("CLOSE" AS VARCHAR) = 'nan' THEN NULL ELSE "CLOSE" END AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'stock_prices' AS table_name, 'VOLUME' AS column_name, count(*) AS ROWS, count(*) - count("VOLUME") AS NULLS, count(DISTINCT "VOLUME") AS DISTINCT_VALUES, CAST(min("VOLUME") AS DOUBLE) AS MIN_VALUE, CAST(max("VOLUME") AS DOUBLE) AS MAX_VALUE, avg(CAST("VOLUME" AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM stock_prices
UNION ALL
SELECT 'news_articles' AS table_name, 'SOURCE' AS column_name, count(*) AS ROWS, count(*) - count("SOURCE") AS NULLS, count(DISTINCT "SOURCE") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("SOURCE")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("SOURCE")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'AUTHOR' AS column_name, count(*) AS ROWS, count(*) - count("AUTHOR") AS NULLS, count(DISTINCT "AUTHOR") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("AUTHOR")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("AUTHOR")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'TITLE' AS column_name, count(*) AS ROWS, count(*) - count("TITLE") AS NULLS, count(DISTINCT "TITLE") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("TITLE")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("TITLE")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'DESCRIPTION' AS column_name, count(*) AS ROWS, count(*) - count("DESCRIPTION") AS NULLS, count(DISTINCT "DESCRIPTION") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("DESCRIPTION")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("DESCRIPTION")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'CONTENT' AS column_name, count(*) AS ROWS, count(*) - count("CONTENT") AS NULLS, count(DISTINCT "CONTENT") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("CONTENT")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("CONTENT")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'URL' AS column_name, count(*) AS ROWS, count(*) - count("URL") AS NULLS, count(DISTINCT "URL") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("URL")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("URL")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'PUBLISHED_AT' AS column_name, count(*) AS ROWS, count(*) - count("PUBLISHED_AT") AS NULLS, count(DISTINCT "PUBLISHED_AT") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles' AS table_name, 'RAW' AS column_name, count(*) AS ROWS, count(*) - count("RAW") AS NULLS, count(DISTINCT "RAW") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("RAW")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("RAW")) AS BIGINT) AS MAX_LENGTH FROM news_articles
UNION ALL
SELECT 'news_articles_sentiment' AS table_name, 'TITLE' AS column_name, count(*) AS ROWS, count(*) - count("TITLE") AS NULLS, count(DISTINCT "TITLE") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("TITLE")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("TITLE")) AS BIGINT) AS MAX_LENGTH FROM news_articles_sentiment
UNION ALL
SELECT 'news_articles_sentiment' AS table_name, 'CONTENT' AS column_name, count(*) AS ROWS, count(*) - count("CONTENT") AS NULLS, count(DISTINCT "CONTENT") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("CONTENT")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("CONTENT")) AS BIGINT) AS MAX_LENGTH FROM news_articles_sentiment
UNION ALL
SELECT 'news_articles_sentiment' AS table_name, 'PUBLISHED_AT' AS column_name, count(*) AS ROWS, count(*) - count("PUBLISHED_AT") AS NULLS, count(DISTINCT "PUBLISHED_AT") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM news_articles_sentiment
UNION ALL
SELECT 'news_articles_sentiment' AS table_name, 'SYMBOL' AS column_name, count(*) AS ROWS, count(*) - count("SYMBOL") AS NULLS, count(DISTINCT "SYMBOL") AS DISTINCT_VALUES, CAST(NULL AS DOUBLE) AS MIN_VALUE, CAST(NULL AS DOUBLE) AS MAX_VALUE, CAST(NULL AS DOUBLE) AS MEAN_VALUE, CAST(min(length("SYMBOL")) AS BIGINT) AS MIN_LENGTH, CAST(max(length("SYMBOL")) AS BIGINT) AS MAX_LENGTH FROM news_articles_sentiment
UNION ALL
SELECT 'news_articles_sentiment' AS table_name, 'SENTIMENT_SCORE' AS column_name, count(*) AS ROWS, count(*) - count(CASE WHEN CAST("SENTIMENT_SCORE" AS VARCHAR) = 'nan' THEN NULL ELSE "SENTIMENT_SCORE" END) AS NULLS, count(DISTINCT CASE WHEN CAST("SENTIMENT_SCORE" AS VARCHAR) = 'nan' THEN NULL ELSE "SENTIMENT_SCORE" END) AS DISTINCT_VALUES, CAST(min(CASE WHEN CAST("SENTIMENT_SCORE" AS VARCHAR) = 'nan' THEN NULL ELSE "SENTIMENT_SCORE" END) AS DOUBLE) AS MIN_VALUE, CAST(max(CASE WHEN CAST("SENTIMENT_SCORE" AS VARCHAR) = 'nan' THEN NULL ELSE "SENTIMENT_SCORE" END) AS DOUBLE) AS MAX_VALUE, avg(CAST(CASE WHEN CAST("SENTIMENT_SCORE" AS VARCHAR) = 'nan' THEN NULL ELSE "SENTIMENT_SCORE" END AS DOUBLE)) AS MEAN_VALUE, CAST(NULL AS BIGINT) AS MIN_LENGTH, CAST(NULL AS BIGINT) AS MAX_LENGTH FROM news_articles_sentiment
