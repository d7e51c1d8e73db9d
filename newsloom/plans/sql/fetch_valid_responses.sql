WITH logged AS (
    SELECT attempt.source, poll_id, payload,
           row_number() OVER (PARTITION BY attempt.source ORDER BY poll_id, attempt_no) AS line,
           CASE WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN try_cast(payload AS JSON) IS NULL THEN 'not_json'
                ELSE 'ok' END AS result
    FROM (SELECT DISTINCT * FROM fetch_attempts) AS attempt LEFT JOIN feed_responses USING (poll_id)
    WHERE attempt.source IN (SELECT source FROM feed_manifest)
), played AS (
    SELECT poll.source, poll.poll_id, line, result, payload
    FROM (SELECT source, poll_id, min(line) AS first_line FROM logged GROUP BY ALL) AS poll
    JOIN logged ON logged.source = poll.source AND line BETWEEN first_line AND first_line + 2
    QUALIFY line <= coalesce(min(line) FILTER (result = 'ok') OVER (PARTITION BY poll.source, poll.poll_id), line)
)
SELECT source, poll_id, count(*)::INTEGER AS attempts, (count(*) FILTER (result = 'not_json'))::INTEGER AS bad_bodies,
       arg_max(result, line) AS outcome, max(payload) FILTER (result = 'ok') AS payload
FROM played
GROUP BY source, poll_id
