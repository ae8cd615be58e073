SELECT addresspointid, the_geom, strict_longitude, strict_latitude, longitude, latitude
FROM {{points_with_coordinates}}
