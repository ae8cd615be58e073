WITH tickets AS MATERIALIZED (SELECT * FROM {{decoded_messages}} WHERE summons_number IS NOT NULL)
SELECT msg_partition, msg_offset, summons_number, match_type, house_dist, longitude, latitude
FROM {{ticket_address_pairs}}
QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset ORDER BY house_dist, try_cast(h_num_addr AS INT), longitude, latitude
) = 1
