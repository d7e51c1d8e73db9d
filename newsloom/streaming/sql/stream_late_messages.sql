SELECT topic_name, partition_no, msg_offset, msg_ts, max(msg_ts) OVER earlier AS newest_before,
       (epoch_us(newest_before) - epoch_us(msg_ts)) // 1000000 AS late_s
FROM topic_messages
WINDOW earlier AS (
    PARTITION BY topic_name, partition_no ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY msg_ts < newest_before - INTERVAL 30 MINUTE
