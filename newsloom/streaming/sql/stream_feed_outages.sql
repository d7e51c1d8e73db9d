WITH ordered AS (
    SELECT *, coalesce(http_status >= 400, true) AS failed, row_number() OVER feed AS place,
           lead(started_at) OVER feed AS next_start
    FROM (SELECT DISTINCT * FROM fetch_attempts)
    WINDOW feed AS (PARTITION BY source ORDER BY started_at, poll_id, attempt_no)
)
SELECT arg_min(poll_id, place) AS poll_id, arg_min(attempt_no, place) AS attempt_no, source,
       min(started_at) AS began_at, count(*) AS failures, arg_max_null(next_start, place) AS recovered_at
FROM (SELECT *, place - row_number() OVER (PARTITION BY source ORDER BY place) AS run FROM ordered WHERE failed)
GROUP BY source, run
HAVING failures >= 4
