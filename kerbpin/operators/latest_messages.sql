-- The latest decoded message of each summons number; null numbers form one group.
SELECT *
FROM {{decoded_messages}}
QUALIFY row_number() OVER (
    PARTITION BY summons_number ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
