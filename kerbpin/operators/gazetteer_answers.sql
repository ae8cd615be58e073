-- The listed place of each distinct row of questions(house_number, street_name, violation_county, area).
SELECT q.house_number, q.street_name, q.violation_county, latitude AS lat, longitude AS lon
FROM (SELECT DISTINCT house_number, street_name, violation_county, area FROM questions) AS q
LEFT JOIN (SELECT * FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS g
    ON upper(trim(g.house_number, ' ')) = upper(trim(nullif(q.house_number, ''), ' '))
    AND upper(trim(g.street_name, ' ')) = upper(trim(nullif(q.street_name, ''), ' '))
    AND (area IS NULL OR upper(trim(borough, ' ')) = area)
QUALIFY row_number() OVER (
    PARTITION BY q.house_number, q.street_name, q.violation_county ORDER BY latitude, longitude
) = 1
