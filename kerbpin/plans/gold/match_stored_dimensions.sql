WITH in_export AS (
    WITH written AS (SELECT * FROM {{address_dimension_build}} WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
    SELECT h_k, s_k, count(*) AS matches, min([longitude, latitude]) AS place FROM {{bare_name_keys}} GROUP BY ALL
),
in_shapes AS (
    SELECT regexp_replace(coalesce(h_no, ''), '[-[:space:]]', '', 'g') AS house,
        regexp_replace(coalesce(st_name, ''), '[^A-Z0-9]', '', 'g') AS street,
        count(*) AS matches, min([lon, lat]) AS place
    FROM {{address_shapes_import}}
    WHERE lon IS NOT NULL AND lat IS NOT NULL
    GROUP BY ALL
),
keyed AS (
    WITH written AS (SELECT * FROM tickets)
    SELECT *,
        regexp_replace(coalesce(house_number, ''), '[-[:space:]]', '', 'g') AS house,
        regexp_replace(coalesce(street_name, ''), '[^A-Z0-9]', '', 'g') AS street
    FROM {{bare_name_keys}}
)
SELECT summons_number, house_number, street_name,
    coalesce(in_export.matches, 0) AS export_matches, in_export.place[1] AS export_lon, in_export.place[2] AS export_lat,
    coalesce(in_shapes.matches, 0) AS shapes_matches, in_shapes.place[1] AS shapes_lon, in_shapes.place[2] AS shapes_lat
FROM keyed
LEFT JOIN in_export USING (h_k, s_k)
LEFT JOIN in_shapes USING (house, street)
