WITH keyed AS (
    SELECT *, count(*) OVER (PARTITION BY house_number, street_name, violation_county) AS entries
    FROM {{keyed_cache_entries}}
),
choices AS (
    SELECT house_number, street_name, violation_county, lat, lon, 'cache' AS origin, entries, 1 AS preference
    FROM keyed
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    UNION ALL
    SELECT house_number, street_name, violation_county, latitude, longitude, 'address_points', entries, 2
    FROM keyed
    JOIN {{silver_addresses}} ON st_name = st_name_norm AND h_num_addr = h_num_norm AND boro_name = boro_norm
    WHERE h_num_norm <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL
    SELECT house_number, street_name, violation_county, NULL, NULL, 'miss', entries, 3 FROM keyed
)
SELECT * EXCLUDE (preference)
FROM choices
QUALIFY row_number() OVER (PARTITION BY house_number, street_name, violation_county ORDER BY preference, lat, lon) = 1
