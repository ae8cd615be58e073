WITH written AS {{points_with_coordinates}}
SELECT h_k, s_k, longitude, latitude
FROM {{bare_name_keys}}
QUALIFY row_number() OVER (PARTITION BY h_k, s_k ORDER BY longitude, latitude) = 1
