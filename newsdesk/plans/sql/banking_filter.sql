SELECT title, summary, category, url, published_at FROM news_processed WHERE category = 'banking'
