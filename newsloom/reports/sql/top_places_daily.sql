-- uses: article_places, article_entities
SELECT *,
       (SELECT count(*) FROM article_places WHERE day = ranked.day - 1 AND place = ranked.place)
           AS previous_articles,
       (SELECT entity
        FROM article_places JOIN article_entities USING (article_id, day)
        WHERE day = ranked.day AND place = ranked.place
        GROUP BY entity ORDER BY count(*) DESC, entity LIMIT 1) AS top_entity
FROM (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, place))::INTEGER AS rank_no, place,
           count(*) AS articles
    FROM article_places
    GROUP BY day, place
    QUALIFY rank_no <= 10
) AS ranked
