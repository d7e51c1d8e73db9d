-- The cleaned landed articles with the dictionary's three labels.
-- uses: clean_articles, text_topics, text_name_lists
SELECT article.*, coalesce(topic, 'unclassified') AS topic,
       coalesce(geolocations, []) AS geolocations, coalesce(entities, []) AS entities
FROM clean_articles AS article
LEFT JOIN text_topics ON text_topics.text = left(content, 6000)
LEFT JOIN text_name_lists ON text_name_lists.text = left(content, 6000)
