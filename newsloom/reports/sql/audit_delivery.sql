SELECT topic_name, partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       count(*) - count(msg_value) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(msg_value) - count(DISTINCT msg_value) AS resent
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic_name, partition_no ORDER BY msg_offset) AS step
    FROM topic_messages
)
GROUP BY ALL
