-- uses: ingest_feeds, latest_replies, enrich_parse_response
SELECT article.*, len(string_split(content, ' '))::INTEGER AS word_count, true AS processed,
       topic, geolocations, entities, in_taxonomy
FROM (
    SELECT poll_id, item_pos, trim(title, ' ') AS title, trim(date, ' ') AS date, trim(image, ' ') AS image,
           trim(content, ' ') AS content, trim(url, ' ') AS url, trim(source, ' ') AS source
    FROM ingest_feeds
) AS article
JOIN latest_replies ON prompt_sha256 = sha256(left(content, 6000))
JOIN enrich_parse_response USING (call_id)
WHERE outcome = 'ok'
