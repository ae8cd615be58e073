WITH usable AS (
    SELECT * FROM {{silver_addresses}} WHERE boro_name IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
),
explained AS (
    SELECT issuer_type, st_name_norm,
        CASE
            WHEN coalesce(st_name_norm, '') = '' THEN 'no_street'
            WHEN boro_norm = 'UNKNOWN' THEN 'unknown_borough'
            WHEN NOT EXISTS (FROM usable WHERE st_name = st_name_norm) THEN 'street_not_listed'
            WHEN NOT EXISTS (FROM usable WHERE st_name = st_name_norm AND boro_name = boro_norm)
                THEN 'street_in_other_borough'
            WHEN coalesce(h_num_norm, '') = '' THEN 'no_house_number'
            ELSE 'no_near_house'
        END AS reason
    FROM {{ticket_address_pairs}}
    WHERE match_type = 'NONE'
)
SELECT issuer_type, reason, count(*) AS ticket_rows, count(DISTINCT st_name_norm) AS street_keys
FROM explained
GROUP BY ALL
