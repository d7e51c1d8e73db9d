-- Every appearance of a non-empty url in a titled feed item.
-- uses: feed_items
SELECT poll_id, source, fetched_at, item_pos, trim(url, ' ') AS url
FROM feed_items
WHERE (reason IS NULL OR reason = 'null_field') AND trim(url, ' ') <> ''
