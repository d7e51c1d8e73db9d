SELECT article_id,
       list_where(
           ['title', 'date', 'image', 'content', 'url', 'source'],
           [value IS NULL FOR value IN [title, date, image, content, url, source]]
       ) AS raw_violations,
       CASE WHEN url IS NULL THEN 'dropped'
            WHEN date IS NULL OR image IS NULL THEN 'rejected'
            WHEN len(raw_violations) > 0 THEN 'repaired'
            ELSE 'valid' END AS outcome
FROM raw_articles
