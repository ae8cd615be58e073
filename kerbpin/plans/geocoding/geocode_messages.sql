WITH tickets AS {{decoded_messages}},
questions AS (
    SELECT *,
        CASE violation_county
            WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN' WHEN 'Q' THEN 'QUEENS'
            WHEN 'B' THEN 'BRONX' WHEN 'R' THEN 'STATEN ISLAND'
        END AS area
    FROM tickets
),
places AS {{gazetteer_answers}}
SELECT house_number, street_name, violation_county, lat, lon FROM {{tickets_with_place}}
