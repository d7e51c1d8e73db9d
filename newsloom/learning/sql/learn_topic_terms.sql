-- uses: text_tokens
WITH labelled AS (
    SELECT topic, content, count(*) OVER (PARTITION BY topic) AS inside, count(*) OVER () - inside AS outside
    FROM warehouse_articles
    WHERE topic IN (SELECT topic FROM topic_labels)
), counts AS (
    SELECT topic, term, count(*)::DOUBLE AS a, inside - a AS b,
           sum(a) OVER (PARTITION BY term) - a AS c, outside - c AS d
    FROM (
        SELECT topic, inside, outside, unnest(list_distinct(tokens)) AS term
        FROM labelled JOIN text_tokens ON text = left(content, 6000)
    )
    GROUP BY topic, inside, outside, term
)
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY odds_ratio DESC, term))::INTEGER AS rank_no,
       term, a::BIGINT AS articles, odds_ratio
FROM (SELECT *, ((a + 0.5) * (d + 0.5)) / ((b + 0.5) * (c + 0.5)) AS odds_ratio FROM counts)
JOIN topic_labels USING (topic)
WHERE a >= 5 AND odds_ratio > 1
QUALIFY rank_no <= 50
