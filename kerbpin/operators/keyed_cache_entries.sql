-- Every cache entry with flat coordinates and the match keys of its address.
WITH tickets AS (
    SELECT house_number, street_name, violation_county, coords.lat, coords.lon, '' AS violation_code FROM geo_cache
)
SELECT * FROM {{keyed_tickets}}
