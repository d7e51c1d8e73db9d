-- Each text's places and entities in order of first mention.
-- uses: text_names
SELECT text,
       list(full_name ORDER BY first_token, full_name) FILTER (kind = 'place') AS geolocations,
       list(full_name ORDER BY first_token, full_name) FILTER (kind = 'entity') AS entities
FROM text_names
GROUP BY text
