-- The loaded articles, with 'other' in place of a topic that is not a label.
SELECT * REPLACE (if(topic IN (SELECT topic FROM topic_labels), topic, 'other') AS topic)
FROM warehouse_articles
