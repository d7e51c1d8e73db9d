-- The last non-null reply to each prompt.
SELECT prompt_sha256, max(call_id) AS call_id, arg_max(response, call_id) AS response
FROM model_responses
WHERE response IS NOT NULL
GROUP BY prompt_sha256
