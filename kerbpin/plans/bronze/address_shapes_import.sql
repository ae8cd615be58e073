SELECT source_file, address_id, h_no, st_name, borocode, s.geometry.y AS lat, s.geometry.x AS lon,
    created::VARCHAR AS created, modified::VARCHAR AS modified
FROM address_shapes AS s
WHERE source_file NOT IN (SELECT source_file FROM address_shapes AS f WHERE f.geometry.shape_type <> 'Point')
QUALIFY row_number() OVER (PARTITION BY source_file, address_id ORDER BY record_no) = 1
