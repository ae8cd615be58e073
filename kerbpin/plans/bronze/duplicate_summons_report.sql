SELECT summons_number,
    count(*) AS message_count,
    count(DISTINCT [msg_value]) AS payload_count,
    min(msg_time) AS first_time,
    max(msg_time) AS last_time
FROM {{decoded_messages}}
GROUP BY summons_number
HAVING count(*) > 1
