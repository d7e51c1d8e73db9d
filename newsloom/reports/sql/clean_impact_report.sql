SELECT trim(coalesce(source, 'Unknown'), ' ') AS source, field_name,
       CASE WHEN url IS NULL THEN 'dropped'
            WHEN value IS NULL THEN if(field_name IN ('date', 'image'), 'still_null', 'filled')
            WHEN trim(value, ' ') = '' THEN 'empty'
            WHEN trim(value, ' ') <> value THEN 'trimmed'
            ELSE 'unchanged' END AS effect,
       count(*) AS articles
FROM (
    SELECT source, url, unnest(['title', 'date', 'image', 'content', 'url', 'source']) AS field_name,
           unnest([title, date, image, content, url, source]) AS value
    FROM raw_articles
)
GROUP BY ALL
