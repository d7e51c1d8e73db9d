-- uses: clean_articles, latest_replies
SELECT article_id, call_id, response, if(call_id IS NULL, 'no_reply', NULL) AS error
FROM clean_articles LEFT JOIN latest_replies ON prompt_sha256 = sha256(left(content, 6000))
