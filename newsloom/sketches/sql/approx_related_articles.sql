-- Every true pair. The signature method misses none, so it can be held to the exact answer.
-- uses: article_names
WITH sets AS (
    SELECT article_id, source, name, count(*) OVER (PARTITION BY article_id) AS size
    FROM article_names
    GROUP BY article_id, source, name
    QUALIFY size >= 3
)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets AS a JOIN sets AS b ON a.name = b.name AND a.article_id < b.article_id AND a.source <> b.source
GROUP BY a.article_id, b.article_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
