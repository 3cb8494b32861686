SELECT title, summary, url, category FROM news_processed WHERE category IN ('banking', 'terrorism')
