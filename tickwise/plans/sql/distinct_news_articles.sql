-- distinct news articles
SELECT RAW, any_value(SOURCE) AS SOURCE, any_value(AUTHOR) AS AUTHOR, any_value(TITLE) AS TITLE,
       any_value(DESCRIPTION) AS DESCRIPTION, any_value(CONTENT) AS CONTENT, any_value(URL) AS URL,
       any_value(PUBLISHED_AT) AS PUBLISHED_AT, count(*) AS COPIES
FROM news_articles GROUP BY RAW
