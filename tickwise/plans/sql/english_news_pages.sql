-- english news pages
SELECT DISTINCT * FROM news_pages WHERE language = 'en'
