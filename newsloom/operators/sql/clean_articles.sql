SELECT *, len(string_split(content, ' '))::INTEGER AS word_count, true AS processed
FROM (
    SELECT article_id, ingest_ts, trim(coalesce(title, 'Untitled'), ' ') AS title, trim(date, ' ') AS date,
           trim(image, ' ') AS image, trim(coalesce(content, 'No Content'), ' ') AS content,
           trim(url, ' ') AS url, trim(coalesce(source, 'Unknown'), ' ') AS source
    FROM raw_articles
    WHERE url IS NOT NULL
)
