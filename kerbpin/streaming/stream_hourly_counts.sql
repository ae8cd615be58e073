SELECT date_trunc('hour', msg_time) AS hour_start,
    count(*) AS message_count,
    count(*) - count(summons_number) AS unusable_count,
    count(summons_number) FILTER (violation_code IN ('5', '7', '12', '36')) AS camera_count,
    count(summons_number) FILTER (NOT regexp_matches(coalesce(house_number, ''), '[1-9]')) AS no_house_count
FROM {{decoded_messages}}
GROUP BY ALL
