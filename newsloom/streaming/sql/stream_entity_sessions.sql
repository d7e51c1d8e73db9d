-- uses: article_entities
WITH gaps AS (
    SELECT entity, ingest_ts,
           ingest_ts >= lag(ingest_ts) OVER (PARTITION BY entity ORDER BY ingest_ts) + INTERVAL 6 HOUR AS opens
    FROM article_entities
)
SELECT entity, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*) AS articles
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity ORDER BY ingest_ts) AS spell FROM gaps)
GROUP BY entity, spell
