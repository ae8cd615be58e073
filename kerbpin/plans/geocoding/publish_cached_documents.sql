WITH places AS {{geocode_cache_update}}
SELECT summons_number, house_number, street_name, violation_county, lat, lon
FROM {{tickets_with_place}}
WHERE lat IS NOT NULL
