-- The distinct one-token terms of each labelled topic.
-- uses: text_tokens
SELECT DISTINCT topic_id, topic, tokens[1] AS token
FROM topic_terms JOIN topic_labels USING (topic_id) JOIN text_tokens ON text = term
WHERE len(tokens) = 1
