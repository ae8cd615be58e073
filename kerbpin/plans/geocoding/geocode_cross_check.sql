WITH pairs AS MATERIALIZED (
    SELECT *
    FROM {{keyed_cache_entries}}
    JOIN {{silver_addresses}} ON st_name = st_name_norm AND h_num_addr = h_num_norm AND boro_name = boro_norm
    WHERE h_num_norm <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT house_number, street_name, violation_county, lat, lon,
    min(distance_m) AS distance_m, min(distance_m) > 250 AS suspect
FROM {{pairs_with_distance}}
GROUP BY ALL
