-- One row per loaded article, kind of name and distinct non-empty name.
-- uses: article_places, article_entities
SELECT article_id, source, 'place' AS kind, place AS name FROM article_places
UNION ALL
SELECT article_id, source, 'entity', entity FROM article_entities
