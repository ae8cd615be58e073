WITH address_points AS {{bronze_address_ingest}}
SELECT house_number, street_name, boroughcode AS borough_code, longitude, latitude FROM {{points_with_coordinates}}
