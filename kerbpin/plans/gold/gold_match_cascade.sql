SELECT * EXCLUDE (house_number, street_name, violation_county) FROM {{cascade_rows}}
