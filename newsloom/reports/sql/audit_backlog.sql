-- uses: group_positions
WITH assignments AS (
    SELECT group_name, topic_name, partition_no FROM group_positions
    UNION
    SELECT group_name, topic_name, topic_messages.partition_no
    FROM group_positions JOIN topic_messages USING (topic_name)
)
SELECT group_name, topic_name, partition_no, next_offset,
       count(msg_offset) FILTER (coalesce(msg_offset >= next_offset, true)) AS waiting,
       min(msg_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_waiting
FROM assignments
LEFT JOIN group_positions USING (group_name, topic_name, partition_no)
LEFT JOIN topic_messages USING (topic_name, partition_no)
GROUP BY ALL
