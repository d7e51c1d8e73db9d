SELECT *, count(*) OVER same AS copies, max(ingest_ts) OVER same AS last_seen
FROM warehouse_articles
WINDOW same AS (PARTITION BY url, title, date, image, content, source, if(url = '', article_id, NULL))
QUALIFY row_number() OVER (same ORDER BY ingest_ts, article_id) = 1
