SELECT msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(raw_text, '[[:space:]]*') THEN 'empty'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN coalesce(trim(summons_number, ' '), '') = '' THEN 'no_summons_number'
    END AS reason,
    raw_text
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
