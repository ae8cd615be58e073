SELECT summons_number, st_name_norm, h_num_addr, boro_norm, match_type, longitude, latitude
FROM {{cascade_rows}}
WHERE issuer_type = 'OFFICER' AND match_type IN ('EXACT', 'FUZZY')
