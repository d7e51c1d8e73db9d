SELECT source, base_url || endpoint AS request_url, poll_id IS NOT NULL AS answered, poll_id, fetched_at, payload
FROM feed_manifest LEFT JOIN feed_responses USING (source)
QUALIFY row_number() OVER (PARTITION BY source ORDER BY fetched_at DESC, poll_id DESC) = 1
