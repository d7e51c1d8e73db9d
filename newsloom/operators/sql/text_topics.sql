-- The topic with most term hits in each text that has any.
-- uses: topic_tokens
SELECT text, topic_id, topic, count(*)::INTEGER AS hits
FROM (SELECT text, unnest(tokens) AS token FROM text_tokens) JOIN topic_tokens USING (token)
GROUP BY text, topic_id, topic
QUALIFY row_number() OVER (PARTITION BY text ORDER BY hits DESC, topic_id) = 1
