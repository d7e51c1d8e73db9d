SELECT source, count(*) AS articles,
       count(*) FILTER (title = 'Untitled' OR content = 'No Content') AS placeholders,
       count(*) FILTER (content = '') AS empty_content,
       count(*) FILTER (url = '') AS empty_url,
       count(*) FILTER (word_count <> len(string_split(content, ' '))) AS wrong_word_count,
       count(*) FILTER (topic NOT IN (SELECT topic FROM topic_labels)) AS off_taxonomy,
       count(*) FILTER (entities IS NULL) AS null_entities,
       count(nullif(url, '')) - count(DISTINCT nullif(url, '')) AS repeated_urls
FROM warehouse_articles
GROUP BY source
