WITH questions AS (
    SELECT *,
        upper(trim(violation_county, ' ')) AS county,
        CASE WHEN county IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND') THEN county END AS area
    FROM tickets
),
places AS {{gazetteer_answers}}
SELECT summons_number, house_number, street_name, violation_county, lat, lon FROM {{tickets_with_place}}
