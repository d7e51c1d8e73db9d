-- uses: text_topics
WITH respellings AS (
    SELECT stored.text AS old_topic, arg_min(topic, topic_id) AS respelled
    FROM topic_labels
    JOIN text_tokens AS label ON label.text IN (topic, gloss)
    JOIN text_tokens AS stored USING (phrase)
    GROUP BY stored.text
), articles AS (
    SELECT article_id, content, topic AS old_topic, topic IN (SELECT topic FROM topic_labels) AS is_label
    FROM warehouse_articles
)
SELECT article_id, old_topic, if(is_label, old_topic, coalesce(respelled, topic, 'unclassified')) AS topic,
       CASE WHEN is_label THEN 'none'
            WHEN respelled IS NOT NULL THEN 'spelling'
            WHEN hits > 0 THEN 'dictionary'
            ELSE 'unclassified' END AS repair
FROM articles LEFT JOIN respellings USING (old_topic) LEFT JOIN text_topics ON text = left(content, 6000)
