SELECT timezone('UTC', ingest_ts)::DATE AS day, source, count(*) AS articles, sum(word_count)::BIGINT AS words,
       sum(strlen(title || date || image || content || url || source || topic))::BIGINT AS text_bytes,
       sum(len(geolocations) + coalesce(len(entities), 0))::BIGINT AS listed_names,
       count(*) FILTER (entities IS NULL) AS null_entities
FROM warehouse_articles
GROUP BY day, source
