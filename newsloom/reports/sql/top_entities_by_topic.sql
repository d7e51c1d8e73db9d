-- uses: article_entities
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, entity))::INTEGER AS rank_no, entity,
       count(*) AS articles, count(DISTINCT source) AS sources,
       first(source ORDER BY ingest_ts, article_id) AS first_source, min(ingest_ts) AS first_seen
FROM article_entities
WHERE topic IN (SELECT topic FROM topic_labels)
GROUP BY topic, entity
QUALIFY rank_no <= 10
