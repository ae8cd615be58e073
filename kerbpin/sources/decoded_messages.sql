-- Every message with its text, its JSON object if it is one, and the ticket fields in that object.
SELECT *,
    body ->> 'summons_number' AS summons_number,
    body ->> 'issue_date' AS issue_date,
    body ->> 'violation_code' AS violation_code,
    body ->> 'violation_description' AS violation_description,
    body ->> 'fine_amount' AS fine_amount,
    body ->> 'registration_state' AS registration_state,
    body ->> 'vehicle_make' AS vehicle_make,
    body ->> 'street_name' AS street_name,
    body ->> 'plate_id' AS plate_id,
    body ->> 'state' AS state,
    body ->> 'vehicle_body_type' AS vehicle_body_type,
    body ->> 'plate_type' AS plate_type,
    body ->> 'issuing_agency' AS issuing_agency,
    body ->> 'street_code1' AS street_code1,
    body ->> 'street_code2' AS street_code2,
    body ->> 'street_code3' AS street_code3,
    body ->> 'vehicle_expiration_date' AS vehicle_expiration_date,
    body ->> 'violation_location' AS violation_location,
    body ->> 'violation_precinct' AS violation_precinct,
    body ->> 'issuer_precinct' AS issuer_precinct,
    body ->> 'issuer_code' AS issuer_code,
    body ->> 'issuer_command' AS issuer_command,
    body ->> 'issuer_squad' AS issuer_squad,
    body ->> 'violation_time' AS violation_time,
    body ->> 'violation_county' AS violation_county,
    body ->> 'violation_in_front_of_or_opposite' AS violation_in_front_of_or_opposite,
    body ->> 'house_number' AS house_number,
    body ->> 'date_first_observed' AS date_first_observed,
    body ->> 'law_section' AS law_section,
    body ->> 'sub_division' AS sub_division,
    body ->> 'days_parking_in_effect' AS days_parking_in_effect,
    body ->> 'from_hours_in_effect' AS from_hours_in_effect,
    body ->> 'to_hours_in_effect' AS to_hours_in_effect,
    try_cast(regexp_extract((body -> 'unregistered_vehicle')::VARCHAR, '^-?[0-9]+$') AS INT) AS unregistered_vehicle,
    try_cast(regexp_extract((body -> 'vehicle_year')::VARCHAR, '^-?[0-9]+$') AS INT) AS vehicle_year,
    body ->> 'meter_number' AS meter_number,
    try_cast(regexp_extract((body -> 'feet_from_curb')::VARCHAR, '^-?[0-9]+$') AS INT) AS feet_from_curb
FROM (
    SELECT msg_partition, msg_offset, msg_time, msg_value,
        try(decode(msg_value)) AS raw_text,
        CASE WHEN regexp_matches(raw_text, '^\s*\{') THEN try_cast(raw_text AS JSON) END AS body
    FROM ticket_messages
)
