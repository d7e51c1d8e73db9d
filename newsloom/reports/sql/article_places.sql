-- One row per loaded article and distinct non-empty place.
SELECT DISTINCT article_id, ingest_ts, timezone('UTC', ingest_ts)::DATE AS day, source, place
FROM (SELECT *, unnest(geolocations) AS place FROM warehouse_articles)
WHERE place <> ''
