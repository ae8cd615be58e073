SELECT summons_number,
    CASE WHEN o.match_type = 'NONE' THEN 'gained' WHEN n.match_type = 'NONE' THEN 'lost' ELSE 'changed' END AS effect,
    o.match_type AS old_match_type, n.match_type AS new_match_type,
    o.longitude AS old_longitude, o.latitude AS old_latitude,
    n.longitude AS new_longitude, n.latitude AS new_latitude
FROM {{gold_best_per_ticket}} AS o
JOIN (WITH address_points AS {{bronze_address_ingest}} SELECT * FROM {{gold_best_per_ticket}}) AS n
    USING (summons_number)
WHERE o.match_type <> n.match_type
    OR o.longitude IS DISTINCT FROM n.longitude
    OR o.latitude IS DISTINCT FROM n.latitude
