-- uses: article_entities
WITH profiles AS (
    SELECT source, entity, count(*) AS weight, count(*) OVER (PARTITION BY source) AS size,
           sqrt(sum(weight * weight) OVER (PARTITION BY source)) AS norm
    FROM article_entities
    GROUP BY source, entity
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard, sum(a.weight * b.weight) / (a.norm * b.norm) AS cosine
FROM profiles AS a JOIN profiles AS b ON a.entity = b.entity AND a.source < b.source
GROUP BY a.source, b.source, a.size, b.size, a.norm, b.norm
