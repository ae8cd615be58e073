WITH fitted AS (
    SELECT boro_name, st_name, count(*) AS training_points, list(DISTINCT house) AS houses,
        regr_intercept(longitude, house) AS lon_start, regr_slope(longitude, house) AS lon_step,
        regr_intercept(latitude, house) AS lat_start, regr_slope(latitude, house) AS lat_step
    FROM (SELECT *, try_cast(h_num_addr AS INT) AS house FROM {{silver_addresses}})
    WHERE house IS NOT NULL AND longitude <> 0 AND latitude <> 0
    GROUP BY ALL
)
SELECT boro_norm, st_name_norm, h_num_norm,
    lon_start + lon_step * house AS longitude, lat_start + lat_step * house AS latitude, training_points
FROM (SELECT DISTINCT boro_norm, st_name_norm, h_num_norm, try_cast(h_num_norm AS INT) AS house FROM {{keyed_tickets}})
JOIN fitted ON boro_name = boro_norm AND st_name = st_name_norm
WHERE len(houses) >= 3 AND house BETWEEN list_min(houses) AND list_max(houses) AND NOT list_contains(houses, house)
