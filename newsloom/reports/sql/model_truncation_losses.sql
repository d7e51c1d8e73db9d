-- uses: clean_articles, text_names
SELECT article_id, source, (length(content) - 6000)::INTEGER AS cut_chars,
       count(DISTINCT whole.full_name)::INTEGER AS names,
       coalesce(
           list(DISTINCT whole.full_name ORDER BY whole.full_name)
               FILTER (whole.text IS NOT NULL AND sent.text IS NULL),
           []
       ) AS missed_names
FROM clean_articles
LEFT JOIN text_names AS whole ON whole.text = content
LEFT JOIN text_names AS sent
       ON sent.text = left(content, 6000) AND sent.kind = whole.kind AND sent.full_name = whole.full_name
WHERE length(content) > 6000
GROUP BY article_id, source, content
