WITH assigned AS (
    SELECT poll_id, http_status, elapsed_ms, arg_min(source, attempt_no) OVER poll AS source,
           timezone('UTC', arg_min(started_at, attempt_no) OVER poll)::DATE AS day,
           NOT coalesce(bool_or(http_status < 400) OVER poll, false) AS failed
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    WINDOW poll AS (PARTITION BY poll_id)
), expected AS (
    SELECT source, unnest((SELECT list(DISTINCT day) FROM assigned)) AS day FROM feed_manifest
    UNION SELECT source, day FROM assigned
)
SELECT source, day, source IN (SELECT source FROM feed_manifest) AS listed,
       count(DISTINCT poll_id) AS polls, count(poll_id) AS attempts,
       count(DISTINCT poll_id) FILTER (failed) AS failed_polls,
       count(*) FILTER (http_status = 429) AS throttled,
       count(poll_id) - count(http_status) AS no_status, avg(elapsed_ms) AS mean_ms
FROM expected LEFT JOIN assigned USING (source, day)
GROUP BY source, day
