WITH played AS (
    SELECT *, coalesce(http_status < 400, false) AS ok
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    WINDOW earlier AS (PARTITION BY poll_id ORDER BY attempt_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier < 3 AND NOT coalesce(bool_or(ok) OVER earlier, false)
)
SELECT poll_id, arg_min(source, attempt_no) AS source, count(*)::INTEGER AS attempts,
       bool_or(ok) AS succeeded, arg_max_null(http_status, attempt_no) AS last_status,
       (sum(coalesce(elapsed_ms, 30000)) + 2000 * (count(*) - 1))::BIGINT AS total_ms
FROM played
GROUP BY poll_id
