SELECT house_number, street_name, violation_county, coords.lat, coords.lon, false AS is_new FROM geo_cache
UNION ALL
SELECT *, true FROM {{new_cache_entries}}
