SELECT DISTINCT article, '2025040607' AS start_hour, '2025040707' AS end_hour,
       'https://api.example/per-article/en.pedia/all-access/user/' || url_encode(article)
           || '/hourly/2025040607/2025040707' AS url,
       json_object('start', start_hour, 'end', end_hour, 'article', article)::VARCHAR AS request_params
FROM tracked_articles
