SELECT cells[1] AS the_geom,
    try_cast(regexp_extract(cells[2], '^[-+]?[0-9]+$') AS BIGINT) AS addresspointid,
    cells[3] AS house_number,
    cells[4] AS street_name,
    cells[5] AS full_street_name,
    try_cast(regexp_extract(cells[6], '^[-+]?[0-9]+$') AS INT) AS boroughcode,
    cells[7] AS zipcode
FROM (
    SELECT list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ) AS cells
    FROM address_csv_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
