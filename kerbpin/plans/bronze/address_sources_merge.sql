SELECT *, count(DISTINCT origin) OVER (PARTITION BY address_id) = 2 AS in_both
FROM (
    SELECT addresspointid AS address_id, house_number, full_street_name AS street_name,
        longitude, latitude, 'points' AS origin
    FROM {{points_with_coordinates}}
    UNION ALL
    SELECT address_id, h_no, st_name, lon, lat, 'shapes' FROM {{address_shapes_import}}
)
WHERE address_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY address_id
    ORDER BY longitude IS NULL OR latitude IS NULL, origin, longitude, latitude, house_number, street_name
) = 1
