-- uses: article_names, text_tokens
SELECT article_id, kind, name AS listed_name
FROM article_names
JOIN warehouse_articles USING (article_id)
JOIN text_tokens AS listed ON listed.text = name
LEFT JOIN text_tokens AS seen ON seen.text = left(content, 6000)
WHERE NOT contains(coalesce(seen.phrase, ''), listed.phrase)
