-- Every address point with its house and borough keys and strict coordinates.
SELECT full_street_name AS spelling,
    ltrim(regexp_replace(house_number, '[^0-9]', '', 'g'), '0') AS h_num_addr,
    CASE boroughcode
        WHEN 1 THEN 'MANHATTAN' WHEN 2 THEN 'BRONX' WHEN 3 THEN 'BROOKLYN'
        WHEN 4 THEN 'QUEENS' WHEN 5 THEN 'STATEN ISLAND'
    END AS boro_name,
    strict_longitude AS longitude,
    strict_latitude AS latitude
FROM {{points_with_coordinates}}
