SELECT topic, "partition", "offset", "timestamp", payload AS value,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'missing'
            WHEN json_valid(payload) THEN 'not_object'
            ELSE 'malformed' END AS reason
FROM decoded WHERE origin = 'message' AND NOT decodable
