-- uses: text_name_lists
SELECT article_id, coalesce(geolocations, []) AS geolocations
FROM raw_articles LEFT JOIN text_name_lists ON text = left(content, 6000)
