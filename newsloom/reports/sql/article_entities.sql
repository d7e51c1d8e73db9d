-- One row per loaded article and distinct non-empty entity.
SELECT DISTINCT article_id, ingest_ts, timezone('UTC', ingest_ts)::DATE AS day, source, topic, entity
FROM (SELECT *, unnest(entities) AS entity FROM warehouse_articles)
WHERE entity <> ''
