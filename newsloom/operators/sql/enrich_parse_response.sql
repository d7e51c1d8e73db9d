WITH replies AS (
    SELECT DISTINCT call_id, response, try_cast(response AS JSON) AS reply FROM model_responses
), calls AS (
    SELECT *, json_extract(reply, '$.tool_calls[*]') AS tools,
           [tool FOR tool IN tools IF (tool ->> '$.tool_name') = 'get_arabic_nlp_analysis'][1] AS chosen,
           try_cast(chosen ->> '$.tool_parameters' AS JSON) AS labels
    FROM replies
), judged AS (
    SELECT call_id, labels,
           CASE WHEN response IS NULL THEN 'no_response'
                WHEN json_type(reply, '$.tool_calls') IS DISTINCT FROM 'ARRAY'
                  OR len([1 FOR tool IN tools
                          IF json_type(tool, '$.tool_name') IS DISTINCT FROM 'VARCHAR'
                          OR json_type(tool, '$.tool_parameters') IS DISTINCT FROM 'VARCHAR']) > 0
                    THEN 'bad_response'
                WHEN chosen IS NULL THEN 'no_call'
                WHEN json_type(labels) IS DISTINCT FROM 'OBJECT' THEN 'bad_parameters'
                WHEN json_type(labels, ['$.topic', '$.geolocations', '$.entities'])
                        IS DISTINCT FROM ['VARCHAR', 'ARRAY', 'ARRAY']
                  OR NOT list_has_all(['VARCHAR'], json_type(labels, '$.geolocations[*]'))
                  OR NOT list_has_all(['VARCHAR'], json_type(labels, '$.entities[*]')) THEN 'bad_fields'
                ELSE 'ok' END AS outcome
    FROM calls
)
SELECT call_id, outcome, valid ->> '$.topic' AS topic,
       valid ->> '$.geolocations[*]' AS geolocations, valid ->> '$.entities[*]' AS entities,
       (valid ->> '$.topic') IN (SELECT topic FROM topic_labels) AS in_taxonomy
FROM (SELECT *, if(outcome = 'ok', labels, NULL) AS valid FROM judged)
