-- Each response with its items as a list of JSON values, or the reason why it has none.
SELECT poll_id, source, fetched_at,
       CASE WHEN json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]') END AS items,
       CASE WHEN document IS NULL THEN 'not_json'
            WHEN json_type(listing) = 'ARRAY' OR json(document)::VARCHAR = '{}' THEN NULL
            ELSE 'bad_shape' END AS reason
FROM (
    SELECT *, try_cast(payload AS JSON) AS document,
           CASE WHEN json_type(document) = 'OBJECT' THEN document -> '$.results' ELSE document END AS listing
    FROM feed_responses
)
