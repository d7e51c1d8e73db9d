WITH parts AS (
    SELECT article_id, ingest_ts, url, regexp_extract(url, '(?i)^https?://[^/?#]*') AS origin,
           split_part(url, '#', 1)[length(origin) + 1:] AS rest,
           array_to_string(list_transform(
               string_split(rest, '%'),
               lambda piece, i:
                   if(i > 1 AND regexp_matches(piece, '^[0-9a-fA-F]{2}'), upper(piece[:2]) || piece[3:], piece)
           ), '%') AS escaped,
           split_part(escaped, '?', 1) AS path,
           [p FOR p IN string_split(escaped[length(path) + 2:], '&') IF p <> '' AND NOT p ^@ 'utm_'] AS kept
    FROM warehouse_articles
    WHERE origin <> ''
)
SELECT lower(origin) || rtrim(path, '/') || if(len(kept) > 0, '?' || array_to_string(kept, '&'), '')
           AS canonical_url,
       count(*) AS articles, count(DISTINCT url) AS spellings,
       first(article_id ORDER BY ingest_ts, article_id) AS first_article_id
FROM parts
GROUP BY canonical_url
