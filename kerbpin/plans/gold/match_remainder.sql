SELECT summons_number, house_number, street_name, violation_county, st_name_norm, h_num_norm, boro_norm, issuer_type
FROM {{cascade_rows}}
WHERE match_type = 'NONE'
