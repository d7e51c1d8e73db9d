-- uses: news_end_to_end
SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS run_start,
       count(DISTINCT poll_id) AS responses, count(DISTINCT feed_responses.source) AS feeds,
       count(item_pos) AS published, count(word_count) AS loaded, published - loaded AS analysis_rejects,
       coalesce(sum(word_count), 0)::BIGINT AS loaded_words
FROM feed_responses LEFT JOIN ingest_feeds USING (poll_id) LEFT JOIN news_end_to_end USING (poll_id, item_pos)
GROUP BY run_start
