-- uses: dictionary_labels, enrich_infer, enrich_parse_response
SELECT article_id, if(outcome = 'ok', 'model', 'dictionary') AS backend,
       coalesce(outcome, 'no_response') AS model_outcome, coalesce(reply.topic, offline.topic) AS topic,
       coalesce(reply.geolocations, offline.geolocations) AS geolocations,
       coalesce(reply.entities, offline.entities) AS entities
FROM dictionary_labels AS offline
JOIN enrich_infer USING (article_id)
LEFT JOIN enrich_parse_response AS reply USING (call_id)
