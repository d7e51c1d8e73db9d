-- uses: group_positions
SELECT partition_no, msg_offset, msg_ts, hex(msg_value) AS value_hex
FROM topic_messages
LEFT JOIN (FROM group_positions WHERE group_name = 'group_1') USING (topic_name, partition_no)
WHERE topic_name = 'news_processed' AND coalesce(msg_offset >= next_offset, true)
