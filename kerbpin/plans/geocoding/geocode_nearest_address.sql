WITH locations AS (
    SELECT DISTINCT coords.lat, coords.lon FROM geo_cache WHERE abs(coords.lat) <= 90 AND abs(coords.lon) <= 180
),
pairs AS MATERIALIZED (
    -- A thousandth of a degree of latitude is 111 metres.
    SELECT lat, lon, latitude, longitude, addresspointid, boroughcode
    FROM locations
    JOIN {{points_with_coordinates}} ON latitude BETWEEN lat - 0.001 AND lat + 0.001
    WHERE addresspointid IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
closest AS (
    SELECT * FROM {{pairs_with_distance}}
    WHERE distance_m <= 100
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_m, addresspointid, boroughcode) = 1
)
SELECT lat, lon, addresspointid, boroughcode, distance_m FROM locations LEFT JOIN closest USING (lat, lon)
