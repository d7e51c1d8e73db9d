SELECT (3 - grouping(day) - grouping(source) - grouping(topic))::INTEGER AS depth, day, source, topic,
       count(*) AS articles, count(DISTINCT nullif(url, '')) AS urls,
       coalesce(sum(word_count), 0)::BIGINT AS words
FROM (SELECT *, timezone('UTC', ingest_ts)::DATE AS day FROM warehouse_articles)
GROUP BY ROLLUP (day, source, topic)
