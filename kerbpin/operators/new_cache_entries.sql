-- The gazetteer's answer for each ticket address that the cache lacks.
WITH questions AS (
    SELECT *,
        CASE violation_county
            WHEN 'K' THEN 'BROOKLYN' WHEN 'M' THEN 'MANHATTAN' WHEN 'Q' THEN 'QUEENS'
            WHEN 'BX' THEN 'BRONX' WHEN 'R' THEN 'STATEN ISLAND'
        END AS area
    FROM {{geocode_pending_addresses}}
)
SELECT * FROM {{gazetteer_answers}}
