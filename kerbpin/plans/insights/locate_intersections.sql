WITH named AS (
    SELECT boro_norm, st_name_norm, regexp_extract(street_name, '(?s) @ (.*)', 1) AS spelling
    FROM {{keyed_tickets}}
    WHERE contains(street_name, ' @ ')
),
crossings AS (
    WITH spellings AS (SELECT spelling FROM named)
    SELECT boro_norm, st_name_norm AS street_a, street_key AS street_b, count(*) AS ticket_rows
    FROM named JOIN {{street_keys_v7}} USING (spelling)
    WHERE street_a <> '' AND street_b <> '' AND street_a <> street_b
    GROUP BY ALL
),
points AS MATERIALIZED (
    SELECT * FROM {{silver_addresses}} WHERE longitude <> 0 AND abs(longitude) <= 180 AND abs(latitude) <= 90
),
pairs AS (
    SELECT crossings.*, a.latitude AS lat, a.longitude AS lon, b.latitude, b.longitude
    FROM crossings
    JOIN points AS a ON a.boro_name = boro_norm AND a.st_name = street_a
    JOIN points AS b ON b.boro_name = boro_norm AND b.st_name = street_b
),
gaps AS (
    SELECT boro_norm, street_a, street_b, ticket_rows, distance_m AS gap_m,
        (lon + longitude) / 2 AS longitude, (lat + latitude) / 2 AS latitude
    FROM {{pairs_with_distance}}
)
SELECT * FROM gaps
WHERE gap_m <= 200
QUALIFY row_number() OVER (PARTITION BY boro_norm, street_a, street_b ORDER BY gap_m, longitude, latitude) = 1
