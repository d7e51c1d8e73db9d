-- The folded tokens of every text, term and name in the tables, to be looked up by the text.
SELECT text,
       regexp_extract_all(
           regexp_replace(translate(lower(text), 'آأإ', 'ااا'), '[\x{0640}\x{064B}-\x{0652}]', '', 'g'),
           '[\p{L}\p{M}\p{N}]+'
       ) AS tokens,
       array_to_string(tokens, ' ') AS phrase
FROM (
    SELECT left(content, 6000) AS text FROM raw_articles
    UNION SELECT trim(content, ' ') FROM raw_articles
    UNION SELECT left(trim(coalesce(content, 'No Content'), ' '), 6000) FROM raw_articles
    UNION SELECT unnest([content, left(content, 6000), topic]) FROM warehouse_articles
    UNION SELECT unnest(list_concat(geolocations, entities)) FROM warehouse_articles
    UNION SELECT unnest([topic, gloss]) FROM topic_labels
    UNION SELECT term FROM topic_terms
    UNION SELECT term FROM name_terms
)
WHERE len(tokens) > 0
