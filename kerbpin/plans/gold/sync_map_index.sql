WITH versions AS MATERIALIZED (
    SELECT is_new, summons_number AS doc_id,
        struct_pack(st_name_norm, boro_norm, h_num_addr, match_type, lat := latitude, lon := longitude) AS content
    FROM (
        SELECT false AS is_new, * FROM {{gold_best_per_ticket}}
        UNION ALL
        SELECT true, * EXCLUDE (refreshed) FROM {{gold_incremental_merge}}
    )
    WHERE summons_number <> '' AND issuer_type = 'OFFICER' AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT doc_id,
    CASE WHEN held IS NULL THEN 'add' WHEN wanted IS NULL THEN 'remove' ELSE 'update' END AS action,
    unnest(wanted)
FROM (SELECT doc_id, content AS held FROM versions WHERE NOT is_new)
FULL JOIN (SELECT doc_id, content AS wanted FROM versions WHERE is_new) USING (doc_id)
WHERE held IS DISTINCT FROM wanted
