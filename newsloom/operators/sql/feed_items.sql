-- Every item of every response with its article fields, and the reason if it cannot be published.
-- uses: feed_documents
SELECT poll_id, source, fetched_at, item_pos, item,
       if(json_exists(item, '$.title'), item ->> '$.title', item ->> '$.headline') AS title,
       CASE WHEN json_exists(item, '$.date') THEN item ->> '$.date'
            WHEN json_exists(item, '$.pubDate') THEN item ->> '$.pubDate' ELSE '' END AS date,
       CASE WHEN json_exists(item, '$.image') THEN item ->> '$.image'
            WHEN json_exists(item, '$.imageUrl') THEN item ->> '$.imageUrl' ELSE '' END AS image,
       if(json_exists(item, '$.content'), item ->> '$.content', '') AS content,
       if(json_exists(item, '$.url'), item ->> '$.url', '') AS url,
       CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN NOT list_has_any(json_keys(item), ['title', 'headline']) THEN 'no_title'
            WHEN title || date || image || content || url IS NULL THEN 'null_field' END AS reason
FROM (
    SELECT poll_id, source, fetched_at, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INTEGER AS item_pos
    FROM feed_documents
)
