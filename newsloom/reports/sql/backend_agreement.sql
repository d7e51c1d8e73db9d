-- uses: labelled_articles, text_topics
SELECT *, articles / sum(articles) OVER (PARTITION BY model_topic) AS share_of_model,
       articles / sum(articles) OVER (PARTITION BY dictionary_topic) AS share_of_dictionary
FROM (
    SELECT stored.topic AS model_topic, coalesce(counted.topic, 'unclassified') AS dictionary_topic,
           count(*) AS articles
    FROM labelled_articles AS stored LEFT JOIN text_topics AS counted ON text = left(content, 6000)
    GROUP BY ALL
)
