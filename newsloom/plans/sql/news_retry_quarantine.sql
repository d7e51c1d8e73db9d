-- uses: ingest_feeds, latest_replies, enrich_parse_response
WITH articles AS (
    SELECT poll_id, item_pos, trim(title, ' ') AS title, trim(date, ' ') AS date, trim(image, ' ') AS image,
           trim(content, ' ') AS content, trim(url, ' ') AS url, trim(source, ' ') AS source
    FROM ingest_feeds
), asked AS (
    SELECT prompt_sha256, early.outcome AS early_outcome,
           if(early.outcome = 'ok', first_call, latest_replies.call_id) AS final_call
    FROM (SELECT prompt_sha256, min(call_id) AS first_call FROM model_responses GROUP BY ALL)
    JOIN enrich_parse_response AS early ON early.call_id = first_call
    LEFT JOIN latest_replies USING (prompt_sha256)
)
SELECT poll_id, item_pos,
       CASE WHEN early_outcome = 'ok' THEN 'loaded' WHEN outcome = 'ok' THEN 'recovered' ELSE 'quarantined' END AS status,
       coalesce(early_outcome, 'no_response') AS first_outcome,
       if(early_outcome = 'ok', NULL, coalesce(outcome, 'no_response')) AS retry_outcome,
       title, date, image, content, url, source,
       len(string_split(content, ' '))::INTEGER AS word_count, true AS processed, topic, geolocations, entities
FROM articles
LEFT JOIN asked ON prompt_sha256 = sha256(left(content, 6000))
LEFT JOIN enrich_parse_response ON call_id = final_call
