WITH headers AS (
    SELECT topic_name, timezone('UTC', msg_ts)::DATE AS day, msg_value[2:5]::BIT::INTEGER AS schema_id,
           count(*) AS messages, sum(octet_length(msg_value) - 5)::BIGINT AS body_bytes
    FROM topic_messages
    WHERE octet_length(msg_value) >= 5 AND hex(msg_value[1:1]) = '00'
    GROUP BY ALL
), versions AS (
    SELECT subject, schema_id AS id, max(version_no) AS highest,
           highest = max(highest) OVER (PARTITION BY subject) AS is_latest
    FROM schema_versions
    GROUP BY subject, schema_id
)
SELECT topic_name, day, schema_id, highest AS version_no, coalesce(is_latest, false) AS is_latest,
       messages, body_bytes
FROM headers LEFT JOIN versions ON subject = topic_name || '_value' AND id = schema_id
