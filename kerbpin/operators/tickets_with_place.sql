-- Every ticket row with the smallest lat, then lon that places holds for its raw address.
SELECT t.*, lat, lon
FROM tickets AS t
LEFT JOIN (
    SELECT * FROM places
    QUALIFY row_number() OVER (PARTITION BY house_number, street_name, violation_county ORDER BY lat, lon) = 1
) AS p
    ON t.house_number IS NOT DISTINCT FROM p.house_number
    AND t.street_name IS NOT DISTINCT FROM p.street_name
    AND t.violation_county IS NOT DISTINCT FROM p.violation_county
