-- uses: article_names, text_tokens
SELECT kind, name AS spelling, phrase AS folded, count(*) AS articles,
       first_value(name) OVER (PARTITION BY kind, phrase ORDER BY count(*) DESC, name) AS preferred
FROM article_names JOIN text_tokens ON text = name
GROUP BY kind, name, phrase
