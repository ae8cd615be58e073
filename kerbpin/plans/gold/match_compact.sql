WITH written AS (
    SELECT row_number() OVER () AS ticket_row, house_number AS house, street_name AS street FROM tickets
    UNION ALL
    SELECT NULL, h_no, st_name FROM {{address_shapes_import}} WHERE lat IS NOT NULL AND lon IS NOT NULL
),
squeezed AS (
    SELECT ticket_row,
        regexp_replace(coalesce(house, ''), '[-[:space:]]', '', 'g') AS house,
        regexp_replace(coalesce(street, ''), '[^A-Z0-9]', '', 'g') AS street
    FROM written
)
SELECT count(DISTINCT t.ticket_row) AS total_rows,
    count(a.house) AS matched_rows,
    coalesce(100.0 * matched_rows / nullif(total_rows, 0), 0) AS match_percent,
    count(DISTINCT t.ticket_row) FILTER (a.house IS NOT NULL) AS matched_ticket_rows
FROM (SELECT * FROM squeezed WHERE ticket_row IS NOT NULL) AS t
LEFT JOIN (SELECT * FROM squeezed WHERE ticket_row IS NULL) AS a ON a.house = t.house AND a.street = t.street
