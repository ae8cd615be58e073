-- The gold rows, with the raw address beside the keys.
WITH silver AS MATERIALIZED {{silver_tickets}},
addresses AS MATERIALIZED {{silver_addresses}},
paired AS MATERIALIZED (
    SELECT silver.*, h_num_addr, 0 AS house_dist, longitude, latitude
    FROM silver
    LEFT JOIN addresses ON st_name = st_name_norm AND h_num_addr = h_num_norm AND boro_name = boro_norm
),
leftovers AS (SELECT * EXCLUDE (h_num_addr, house_dist, longitude, latitude) FROM paired WHERE longitude IS NULL),
fuzzy AS MATERIALIZED (
    SELECT leftovers.*, h_num_addr,
        abs(try_cast(h_num_norm AS INT) - try_cast(h_num_addr AS INT)) AS house_dist, longitude, latitude
    FROM leftovers
    JOIN addresses ON st_name = st_name_norm AND boro_name = boro_norm
    WHERE house_dist IN (0, 2, 4)
    QUALIFY row_number() OVER (
        PARTITION BY summons_number
        ORDER BY house_dist, try_cast(h_num_addr AS INT), longitude, latitude,
            st_name_norm, h_num_norm, boro_norm, issuer_type
    ) = 1
)
SELECT *, 'EXACT' AS match_type FROM paired WHERE longitude IS NOT NULL
UNION ALL
SELECT *, 'FUZZY' FROM fuzzy
UNION ALL
SELECT *, NULL, NULL, NULL, NULL, 'NONE' FROM leftovers ANTI JOIN fuzzy USING (summons_number)
