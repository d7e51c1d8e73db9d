-- uses: clean_articles
WITH known AS (
    SELECT left(content, 6000) AS prompt, article_id AS known_id, topic, geolocations, entities
    FROM warehouse_articles
    WHERE entities IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY ingest_ts DESC, article_id DESC) = 1
), asking AS (
    SELECT article_id, left(content, 6000) AS prompt, min(article_id) OVER (PARTITION BY prompt) AS first_id
    FROM clean_articles
)
SELECT article_id,
       CASE WHEN known_id IS NOT NULL THEN 'reuse' WHEN article_id = first_id THEN 'ask' ELSE 'wait' END AS action,
       coalesce(known_id, first_id) AS from_id, topic, geolocations, entities
FROM asking LEFT JOIN known USING (prompt)
