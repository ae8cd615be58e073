SELECT summons_number, st_name, h_num, boro_name, issuer_type, longitude, latitude
FROM {{v6_tickets}}
LEFT JOIN {{v6_addresses}} USING (st_name, h_num, boro_name)
