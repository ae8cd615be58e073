WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY summons_number ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) AS age
    FROM {{decoded_messages}}
)
SELECT msg_partition, msg_offset, summons_number,
    CASE
        WHEN documents IS NOT NULL THEN 'published'
        WHEN summons_number IS NULL THEN 'no_summons_number'
        WHEN age > 1 THEN 'superseded'
        WHEN violation_code IN ('5', '7', '12', '36') THEN 'camera'
        ELSE 'unmatched'
    END AS fate,
    coalesce(documents, 0) AS document_count
FROM ranked
LEFT JOIN (SELECT summons_number AS on_map, 1 AS newest, count(*) AS documents FROM {{messages_to_map}} GROUP BY ALL)
    ON on_map IS NOT DISTINCT FROM summons_number AND newest = age
