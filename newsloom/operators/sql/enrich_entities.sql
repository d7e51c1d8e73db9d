-- uses: text_names
SELECT article_id, full_name, first_token, mentions
FROM raw_articles JOIN text_names ON text = left(content, 6000)
WHERE kind = 'entity'
