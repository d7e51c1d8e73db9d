-- uses: clean_articles
SELECT 'processed' AS stage, * FROM clean_articles
UNION ALL BY NAME
SELECT 'analyzed' AS stage, * FROM warehouse_articles
