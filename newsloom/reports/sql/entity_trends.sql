-- uses: article_entities
WITH daily AS (SELECT entity, day, count(*) AS articles FROM article_entities GROUP BY ALL)
SELECT today.entity, today.day, today.articles, coalesce(sum(past.articles), 0) / 7 AS baseline,
       today.articles / (baseline + 1) AS score
FROM daily AS today
LEFT JOIN daily AS past ON past.entity = today.entity AND today.day - past.day BETWEEN 1 AND 7
WHERE today.articles >= 5
  AND today.day >= (SELECT timezone('UTC', min(ingest_ts))::DATE + 7 FROM warehouse_articles)
GROUP BY today.entity, today.day, today.articles
HAVING 7 * today.articles >= 3 * (coalesce(sum(past.articles), 0) + 7)
