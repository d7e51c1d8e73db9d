WITH judged AS (
    SELECT DISTINCT prompt_sha256, call_id, http_status, response,
           CASE WHEN response IS NOT NULL THEN 'answered'
                WHEN http_status < 500 AND http_status NOT IN (408, 409, 429) THEN 'refused' END AS ending
    FROM model_responses
), played AS (
    SELECT *, (count(*) OVER earlier + 1)::INTEGER AS attempts
    FROM judged
    WINDOW earlier AS (PARTITION BY prompt_sha256 ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY attempts <= 3 AND count(ending) OVER earlier = 0
)
SELECT prompt_sha256, attempts, coalesce(ending, 'gave_up') AS outcome, call_id, http_status AS last_status, response
FROM played
QUALIFY row_number() OVER (PARTITION BY prompt_sha256 ORDER BY call_id DESC) = 1
