-- The valid places at which the cache puts tickets, with their number of rows.
WITH places AS (
    SELECT *, coords.lat, coords.lon FROM geo_cache WHERE abs(coords.lat) <= 90 AND abs(coords.lon) <= 180
)
SELECT lat, lon, count(*) AS ticket_rows FROM {{tickets_with_place}} WHERE lat IS NOT NULL GROUP BY ALL
