-- uses: feed_items
SELECT poll_id, item_pos, title, date, image, content, url, source
FROM feed_items
WHERE reason IS NULL OR reason = 'null_field'
