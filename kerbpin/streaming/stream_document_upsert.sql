WITH tickets AS (SELECT * FROM {{latest_messages}} WHERE summons_number IS NOT NULL),
places AS (SELECT *, coords.lat, coords.lon FROM geo_cache)
SELECT summons_number, house_number, street_name, violation_county, lat, lon, msg_time
FROM {{tickets_with_place}}
WHERE lat IS NOT NULL
