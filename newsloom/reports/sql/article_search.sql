-- uses: topic_tokens
WITH texts AS (
    SELECT article_id, tokens, coalesce(len(tokens), 0) AS size, count(*) OVER () AS corpus,
           avg(size) OVER () AS mean_size
    FROM warehouse_articles LEFT JOIN text_tokens ON text = content
), postings AS (
    SELECT article_id, token, size, corpus, mean_size, count(*) AS f, count(*) OVER (PARTITION BY token) AS n
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token FROM texts)
    GROUP BY article_id, token, size, corpus, mean_size
), scores AS (
    SELECT topic_id, article_id,
           sum(ln(1 + (corpus - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size)))
               AS score
    FROM postings JOIN topic_tokens USING (token)
    GROUP BY topic_id, article_id
)
SELECT topic_id,
       (row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 9) DESC, article_id))::INTEGER AS rank_no,
       article_id, score
FROM scores
QUALIFY rank_no <= 20
