-- The gazetteer's names in each text. A term matches where each of its tokens stands at its distance from the start.
-- uses: text_tokens
WITH placed AS NOT MATERIALIZED (
    SELECT text, hash(text) AS text_id, len(tokens) AS size, unnest(tokens) AS token,
           generate_subscripts(tokens, 1) AS place
    FROM text_tokens
), matches AS (
    SELECT found.text_id, wanted.text AS term, wanted.size, found.place - wanted.place AS start
    FROM (SELECT text_id, token, place FROM placed) AS found
    JOIN (FROM placed WHERE text IN (SELECT term FROM name_terms)) AS wanted USING (token)
    GROUP BY ALL
    HAVING count(*) = wanted.size
)
SELECT text, kind, full_name, min(start)::INTEGER AS first_token,
       count(DISTINCT start + size)::INTEGER AS mentions
FROM matches JOIN name_terms USING (term) JOIN text_tokens ON hash(text) = text_id
GROUP BY text, kind, full_name
