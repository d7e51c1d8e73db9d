-- uses: feed_urls
SELECT source, url, min(item_pos) AS best_pos, count(DISTINCT poll_id) AS polls,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM feed_urls
GROUP BY source, url
HAVING best_pos >= 30
