-- uses: feed_urls
SELECT poll_id, source, lag(poll_id) OVER (PARTITION BY source ORDER BY fetched_at, poll_id) AS previous_poll_id,
       count(DISTINCT url)::INTEGER AS urls, (count(DISTINCT url) FILTER (is_new))::INTEGER AS new_urls
FROM feed_responses
LEFT JOIN (
    SELECT poll_id, url, rank() OVER (PARTITION BY source, url ORDER BY fetched_at, poll_id) = 1 AS is_new
    FROM feed_urls
    WHERE item_pos < 30
) USING (poll_id)
GROUP BY poll_id, source, fetched_at
