-- uses: dictionary_labels
SELECT * EXCLUDE (ingest_ts) FROM dictionary_labels WHERE date IS NOT NULL AND image IS NOT NULL
