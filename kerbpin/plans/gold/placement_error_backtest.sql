WITH houses AS MATERIALIZED (
    SELECT boro_name, st_name, try_cast(h_num_addr AS INT)::BIGINT AS house, longitude, latitude
    FROM {{silver_addresses}}
    WHERE boro_name IS NOT NULL AND st_name IS NOT NULL AND house IS NOT NULL
        AND longitude <> 0 AND abs(longitude) <= 180 AND abs(latitude) <= 90
    QUALIFY row_number() OVER (PARTITION BY boro_name, st_name, house ORDER BY longitude, latitude) = 1
),
neighbours AS (
    SELECT own.*, other.house AS other_house, other.longitude AS lon, other.latitude AS lat
    FROM houses AS own
    JOIN houses AS other USING (boro_name, st_name)
    WHERE own.house <> other.house
),
pairs AS (
    SELECT boro_name, 'near_house' AS method, longitude, latitude, lon, lat
    FROM neighbours
    WHERE abs(house - other_house) IN (2, 4)
    QUALIFY row_number() OVER (PARTITION BY boro_name, st_name, house ORDER BY abs(house - other_house), other_house) = 1
    UNION ALL
    SELECT boro_name, 'street_line', longitude, latitude,
        avg(lon) + regr_slope(lon, other_house) * (house - avg(other_house)),
        avg(lat) + regr_slope(lat, other_house) * (house - avg(other_house))
    FROM neighbours
    GROUP BY boro_name, st_name, house, longitude, latitude
    HAVING count(*) >= 3 AND house BETWEEN min(other_house) AND max(other_house)
)
SELECT boro_name, method, house_count, count(*) AS placed_count, avg(distance_m) AS mean_m,
    list(distance_m ORDER BY distance_m)[(count(*) + 1) // 2] AS p50_m,
    list(distance_m ORDER BY distance_m)[(9 * count(*) + 9) // 10] AS p90_m
FROM {{pairs_with_distance}}
JOIN (SELECT boro_name, count(*) AS house_count FROM houses GROUP BY boro_name) USING (boro_name)
GROUP BY boro_name, method, house_count
