-- uses: feed_rejects, ingest_feeds, latest_replies, enrich_parse_response
WITH outcomes AS (
    SELECT source, 'ingest' AS stage, reason AS outcome FROM feed_rejects WHERE item_pos < 30
    UNION ALL
    SELECT source, if(outcome = 'ok', 'load', 'analyze'), if(outcome = 'ok', 'loaded', coalesce(outcome, 'no_response'))
    FROM ingest_feeds
    LEFT JOIN latest_replies ON prompt_sha256 = sha256(left(trim(content, ' '), 6000))
    LEFT JOIN enrich_parse_response USING (call_id)
)
SELECT *, records / sum(records) OVER (PARTITION BY source) AS share
FROM (SELECT trim(source, ' ') AS source, stage, outcome, count(*) AS records FROM outcomes GROUP BY ALL)
