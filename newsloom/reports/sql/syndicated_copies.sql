WITH delays AS (
    SELECT source AS follower, first_value(source) OVER carriers AS origin,
           (epoch_us(min(ingest_ts)) - epoch_us(first_value(min(ingest_ts)) OVER carriers)) / 1e6 AS delay_s
    FROM warehouse_articles
    WHERE content NOT IN ('', 'No Content')
    GROUP BY content, source
    WINDOW carriers AS (PARTITION BY content ORDER BY min(ingest_ts), source)
)
SELECT origin, follower, count(*) AS texts, avg(delay_s) AS mean_delay_s, max(delay_s) AS max_delay_s
FROM delays
WHERE follower <> origin
GROUP BY origin, follower
