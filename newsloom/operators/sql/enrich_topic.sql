-- uses: text_topics
SELECT article_id, topic_id, coalesce(topic, 'unclassified') AS topic, coalesce(hits, 0) AS hits
FROM raw_articles LEFT JOIN text_topics ON text = left(content, 6000)
