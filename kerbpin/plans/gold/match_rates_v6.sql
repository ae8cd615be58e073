SELECT count(DISTINCT ticket_row) AS ticket_rows,
    count(longitude) AS matched_rows,
    100.0 * matched_rows / nullif(ticket_rows, 0) AS overall_percent,
    count(*) FILTER (boro_name <> 'UNKNOWN') AS known_rows,
    100.0 * matched_rows / nullif(known_rows, 0) AS known_percent,
    count(DISTINCT ticket_row) FILTER (longitude IS NOT NULL) AS located_ticket_rows,
    100.0 * located_ticket_rows / nullif(ticket_rows, 0) AS located_percent
FROM (SELECT *, row_number() OVER () AS ticket_row FROM {{v6_tickets}})
LEFT JOIN {{v6_addresses}} USING (st_name, h_num, boro_name)
