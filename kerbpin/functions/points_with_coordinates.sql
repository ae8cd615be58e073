-- Address points with their coordinates under the strict and the space-tolerant rule.
SELECT * EXCLUDE (tight, loose),
    try_cast(tight.x AS DOUBLE) AS strict_longitude,
    try_cast(tight.y AS DOUBLE) AS strict_latitude,
    try_cast(loose.x AS DOUBLE) AS longitude,
    try_cast(loose.y AS DOUBLE) AS latitude
FROM (
    SELECT *,
        regexp_extract(the_geom, 'POINT \(([-0-9.]+) ([-0-9.]+)\)', ['x', 'y']) AS tight,
        regexp_extract(the_geom, 'POINT\s*\(\s*([-0-9.]+)\s+([-0-9.]+)\s*\)', ['x', 'y']) AS loose
    FROM address_points
)
