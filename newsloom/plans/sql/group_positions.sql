-- Each consumer group's position in each partition on which it has committed.
SELECT group_name, topic_name, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
FROM consumer_offsets
GROUP BY ALL
