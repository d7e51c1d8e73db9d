-- uses: publication_dates
WITH first_sightings AS (
    SELECT source, date_form, floor((epoch_us(ingest_ts) - epoch_us(published_at)) / 1e6)::BIGINT AS lag_s
    FROM warehouse_articles JOIN publication_dates USING (article_id)
    WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY ingest_ts, article_id) = 1
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY source ORDER BY lag_s) AS reached,
           count(*) OVER (PARTITION BY source) AS total
    FROM first_sightings
    WHERE date_form IN ('iso', 'rfc', 'epoch')
)
SELECT source, count(*) AS articles, count(*) FILTER (lag_s BETWEEN 0 AND 1800) AS within_run,
       min(lag_s) FILTER (reached >= 0.5 * total) AS median_lag_s,
       min(lag_s) FILTER (reached >= 0.95 * total) AS p95_lag_s
FROM ranked
GROUP BY source
