-- uses: news_end_to_end
SELECT poll_id, item_pos, fetched_at, article.* EXCLUDE (poll_id, item_pos)
FROM news_end_to_end AS article JOIN feed_responses USING (poll_id)
