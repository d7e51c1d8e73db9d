-- uses: feed_rejects
SELECT poll_id, source, failure.reason IS NULL AS accepted,
       if(accepted, least(coalesce(len(items), 0), 30), 0)::INTEGER AS articles, failed_pos, failure.reason
FROM feed_documents
LEFT JOIN (
    SELECT poll_id, min(item_pos) AS failed_pos, arg_min(reason, item_pos) AS reason
    FROM feed_rejects
    WHERE reason <> 'null_field' OR item_pos < 30
    GROUP BY poll_id
) AS failure USING (poll_id)
