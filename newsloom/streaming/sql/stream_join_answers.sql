SELECT article_id, call_id, (epoch_us(called_at) - epoch_us(ingest_ts)) // 1000 AS wait_ms
FROM raw_articles
LEFT JOIN (SELECT DISTINCT * FROM model_responses WHERE response IS NOT NULL)
       ON prompt_sha256 = sha256(left(trim(content, ' '), 6000))
      AND called_at BETWEEN ingest_ts AND ingest_ts + INTERVAL 30 MINUTE
WHERE url IS NOT NULL AND trim(content, ' ') <> ''
