-- uses: enrich_parse_response
WITH valid AS (
    SELECT *, count(*) OVER (PARTITION BY prompt_sha256) AS total,
           count(*) OVER (PARTITION BY prompt_sha256, topic) AS votes
    FROM enrich_parse_response JOIN (SELECT DISTINCT call_id, prompt_sha256 FROM model_responses) USING (call_id)
    WHERE outcome = 'ok'
), majority AS (
    SELECT prompt_sha256 AS prompt, entity
    FROM (SELECT *, unnest(entities) AS entity FROM valid)
    WHERE entity <> ''
    GROUP BY prompt_sha256, total, entity
    HAVING 2 * count(DISTINCT call_id) > total
)
SELECT prompt_sha256, count(*) AS answers, count(DISTINCT topic) AS topics,
       last(topic ORDER BY votes, call_id) AS majority_topic, max(votes) / count(*) AS agreement,
       coalesce((SELECT list(entity ORDER BY entity) FROM majority WHERE prompt = prompt_sha256), [])
           AS stable_entities
FROM valid
WHERE total >= 2
GROUP BY prompt_sha256
