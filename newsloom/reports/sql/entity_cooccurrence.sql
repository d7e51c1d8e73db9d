-- uses: article_entities
WITH counted AS (SELECT article_id, entity, count(*) OVER (PARTITION BY entity) AS total FROM article_entities)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS together,
       a.total AS articles_a, b.total AS articles_b,
       count(*) * (SELECT count(DISTINCT article_id) FROM counted) / (a.total * b.total) AS lift
FROM counted AS a JOIN counted AS b ON a.article_id = b.article_id AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.total, b.total
HAVING together >= 3
