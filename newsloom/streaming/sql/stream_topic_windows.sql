-- uses: labelled_articles
SELECT time_bucket(INTERVAL 30 MINUTE, ingest_ts) AS window_start, topic, count(*) AS articles,
       sum(word_count)::BIGINT AS words, count(DISTINCT source) AS sources
FROM labelled_articles
GROUP BY window_start, topic
