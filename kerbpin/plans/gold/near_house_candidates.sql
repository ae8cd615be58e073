SELECT t.*, h_num_addr,
    abs(try_cast(h_num_norm AS INT) - try_cast(h_num_addr AS INT)) AS house_dist, longitude, latitude
FROM (SELECT DISTINCT boro_norm, st_name_norm, h_num_norm FROM {{keyed_tickets}}) AS t
JOIN {{silver_addresses}} ON st_name = st_name_norm AND boro_name = boro_norm
WHERE house_dist IN (0, 2, 4)
