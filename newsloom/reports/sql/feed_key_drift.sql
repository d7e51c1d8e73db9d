-- uses: feed_items
SELECT source, item_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS item_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       item_key IN ('title', 'headline', 'date', 'pubDate', 'image', 'imageUrl', 'content', 'url') AS mapped
FROM (
    SELECT source, fetched_at, unnest(json_keys(item)) AS item_key, unnest(json_type(item, '$.*')) AS kind
    FROM feed_items
)
GROUP BY source, item_key, value_type
