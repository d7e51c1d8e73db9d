-- uses: labelled_articles
WITH newest AS (
    FROM labelled_articles
    QUALIFY url = '' OR row_number() OVER (PARTITION BY url ORDER BY ingest_ts DESC, article_id DESC) = 1
)
SELECT *, articles / sum(articles) OVER (PARTITION BY source) AS topic_share,
       topic_share / (sum(articles) OVER (PARTITION BY topic) / sum(articles) OVER ()) AS lift
FROM (SELECT source, topic, count(*) AS articles FROM newest GROUP BY ALL)
