SELECT summons_number, st_name_norm, h_num_norm, boro_norm, issuer_type, longitude, latitude,
    CASE WHEN longitude IS NULL THEN 'NONE' ELSE 'EXACT' END AS match_type
FROM {{keyed_tickets}}
LEFT JOIN {{silver_addresses}} ON st_name = st_name_norm AND h_num_addr = h_num_norm AND boro_name = boro_norm
