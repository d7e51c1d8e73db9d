-- uses: clean_articles
SELECT *, min(ingest_ts) OVER same AS first_seen, count(*) OVER same AS sightings
FROM clean_articles
WHERE url <> ''
WINDOW same AS (PARTITION BY url)
QUALIFY row_number() OVER (same ORDER BY ingest_ts DESC, article_id DESC) = 1
