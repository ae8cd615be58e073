-- Each keyed ticket row with every located address at or near its house, or else with nulls.
SELECT *, CASE WHEN house_dist = 0 THEN 'EXACT' WHEN house_dist > 0 THEN 'FUZZY' ELSE 'NONE' END AS match_type
FROM (
    SELECT t.*, h_num_addr, longitude, latitude,
        CASE
            WHEN h_num_norm = h_num_addr THEN 0
            ELSE abs(try_cast(h_num_norm AS INT) - try_cast(h_num_addr AS INT))
        END AS house_dist
    FROM {{keyed_tickets}} AS t
    LEFT JOIN (SELECT * FROM {{silver_addresses}} WHERE longitude IS NOT NULL AND latitude IS NOT NULL)
        ON st_name = st_name_norm AND boro_name = boro_norm
        AND (h_num_norm = h_num_addr OR abs(try_cast(h_num_norm AS INT) - try_cast(h_num_addr AS INT)) IN (2, 4))
)
