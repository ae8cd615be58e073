SELECT summons_number AS doc_id, boro_norm, located_by, latitude AS lat, longitude AS lon
FROM {{gold_with_cache_fallback}}
JOIN (SELECT summons_number, boro_norm, issuer_type FROM {{gold_best_per_ticket}}) USING (summons_number)
WHERE summons_number <> '' AND issuer_type = 'OFFICER' AND abs(latitude) <= 90 AND abs(longitude) <= 180
