SELECT summons_number, issue_date, violation_code, violation_description,
    house_number, street_name, violation_county, plate_id
FROM {{decoded_messages}}
