WITH shaped AS (
    SELECT article_id, translate(date, '٠١٢٣٤٥٦٧٨٩', '0123456789') AS text,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN 'dmy'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN 'ymd'
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)') THEN 'iso'
                WHEN regexp_full_match(text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d '
                                             || '(GMT|[+-]([01]\d|2[0-3])[0-5]\d)') THEN 'rfc'
                WHEN regexp_full_match(text, '\d{10}') THEN 'epoch' END AS shape
    FROM warehouse_articles
), parsed AS (
    SELECT *,
           CASE shape
               WHEN 'dmy' THEN try_strptime(text || ' +00', '%d/%m/%Y %z')
               WHEN 'ymd' THEN try_strptime(text || ' +00', '%Y-%m-%d %z')
               WHEN 'iso' THEN try_strptime(replace(text, 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z')
               WHEN 'rfc' THEN try_strptime(replace(text[6:], 'GMT', '+00'), '%d %b %Y %H:%M:%S %z')
               WHEN 'epoch' THEN to_timestamp(try_cast(text AS BIGINT))
           END AS published_at
    FROM shaped
)
SELECT article_id,
       CASE WHEN text = '' THEN 'empty' WHEN published_at IS NULL THEN 'unparsed' ELSE shape END AS date_form,
       published_at
FROM parsed
