-- uses: feed_items
SELECT poll_id, -1 AS item_pos, source, reason FROM feed_documents WHERE reason IS NOT NULL
UNION ALL
SELECT poll_id, item_pos, source, reason FROM feed_items WHERE reason IS NOT NULL
