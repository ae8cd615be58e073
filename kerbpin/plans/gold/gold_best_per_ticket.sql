SELECT summons_number, st_name_norm, boro_norm, issuer_type, h_num_addr, house_dist, longitude, latitude, match_type
FROM {{ticket_address_pairs}}
WHERE summons_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY summons_number
    ORDER BY house_dist, try_cast(h_num_addr AS INT), longitude, latitude,
        st_name_norm, boro_norm, issuer_type, h_num_addr
) = 1
