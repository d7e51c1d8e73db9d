-- uses: article_names, text_tokens
SELECT term, if(as_place >= as_entity, 'place', 'entity') AS kind, sources, texts,
       greatest(as_place, as_entity) / texts AS kind_share
FROM (
    SELECT phrase AS term, count(DISTINCT source) AS sources, count(DISTINCT content) AS texts,
           count(DISTINCT content) FILTER (kind = 'place') AS as_place,
           count(DISTINCT content) FILTER (kind = 'entity') AS as_entity
    FROM article_names JOIN warehouse_articles USING (article_id, source) JOIN text_tokens ON text = name
    WHERE phrase NOT IN (SELECT phrase FROM name_terms JOIN text_tokens ON text = term)
    GROUP BY phrase
)
WHERE sources >= 2 AND texts >= 3
