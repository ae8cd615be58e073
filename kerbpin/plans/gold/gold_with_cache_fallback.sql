WITH places AS (
    SELECT *, coords.lat, coords.lon FROM geo_cache WHERE coords.lat IS NOT NULL AND coords.lon IS NOT NULL
),
cached AS (
    SELECT summons_number, lat, lon
    FROM {{tickets_with_place}}
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY lat, lon) = 1
)
SELECT summons_number,
    CASE WHEN match_type = 'NONE' AND lat IS NOT NULL THEN 'CACHE' ELSE match_type END AS located_by,
    CASE WHEN match_type = 'NONE' THEN lon ELSE longitude END AS longitude,
    CASE WHEN match_type = 'NONE' THEN lat ELSE latitude END AS latitude
FROM {{gold_best_per_ticket}}
JOIN cached USING (summons_number)
