WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY model_name, date_trunc('minute', called_at)) AS in_minute,
           call_id > min(call_id) FILTER (response IS NOT NULL) OVER (PARTITION BY prompt_sha256) AS is_repeat
    FROM (SELECT DISTINCT * FROM model_responses)
)
SELECT timezone('UTC', called_at)::DATE AS day, model_name, count(*) AS calls,
       count(*) - count(response) AS unanswered, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (completion_tokens >= 1000) AS at_limit, count(*) FILTER (is_repeat) AS repeat_calls,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens, max(in_minute) AS peak_per_minute
FROM calls
GROUP BY day, model_name
