WITH versions AS (
    SELECT DISTINCT side, addresspointid,
        (nullif(house_number, ''), nullif(full_street_name, ''), boroughcode, nullif(the_geom, '')) AS version
    FROM (
        SELECT 'old' AS side, * FROM address_points
        UNION ALL BY NAME
        SELECT 'new' AS side, * FROM {{bronze_address_ingest}}
    )
    WHERE addresspointid IS NOT NULL
)
SELECT addresspointid,
    CASE WHEN max(side) = 'new' THEN 'added' WHEN min(side) = 'old' THEN 'removed' ELSE 'changed' END AS change_type,
    count(*) FILTER (side = 'old') AS old_versions,
    count(*) FILTER (side = 'new') AS new_versions
FROM versions
GROUP BY addresspointid
HAVING count(*) <> 2 * count(DISTINCT version)
