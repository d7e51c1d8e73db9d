WITH sightings AS (
    SELECT url, article_id, ingest_ts, row_number() OVER history AS place,
           count(*) OVER (PARTITION BY url) AS total,
           coalesce(title <> lag(title) OVER history, false) AS title_changed,
           coalesce(content <> lag(content) OVER history, false) AS content_changed
    FROM warehouse_articles
    WHERE url <> ''
    WINDOW history AS (PARTITION BY url ORDER BY ingest_ts, article_id)
)
SELECT url, (row_number() OVER history)::INTEGER AS revision, article_id, ingest_ts AS valid_from,
       lead(ingest_ts) OVER history AS valid_to,
       coalesce(lead(place) OVER history, total + 1) - place AS sightings, title_changed, content_changed
FROM sightings
WHERE place = 1 OR title_changed OR content_changed
WINDOW history AS (PARTITION BY url ORDER BY place)
