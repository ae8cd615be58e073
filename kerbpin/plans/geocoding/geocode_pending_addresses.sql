SELECT house_number, street_name, violation_county,
    nullif(house_number, '') || ' ' || nullif(street_name, '') || ', ' || CASE violation_county
        WHEN 'K' THEN 'Brooklyn' WHEN 'M' THEN 'Manhattan' WHEN 'Q' THEN 'Queens'
        WHEN 'BX' THEN 'Bronx' WHEN 'R' THEN 'Staten Island' ELSE 'NY'
    END AS address_text,
    count(*) AS ticket_rows
FROM tickets AS t
ANTI JOIN geo_cache AS c
    ON t.house_number IS NOT DISTINCT FROM c.house_number
    AND t.street_name IS NOT DISTINCT FROM c.street_name
    AND t.violation_county IS NOT DISTINCT FROM c.violation_county
GROUP BY house_number, street_name, violation_county
