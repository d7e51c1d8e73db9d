-- uses: article_places
SELECT time_bucket(INTERVAL 1 HOUR, ingest_ts) - to_hours(hours_back) AS window_start, place,
       count(*) AS articles, max(ingest_ts) AS last_seen
FROM (SELECT *, unnest(range(6)) AS hours_back FROM article_places)
GROUP BY window_start, place
HAVING articles >= 3
