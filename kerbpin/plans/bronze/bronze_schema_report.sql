WITH layout AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
        CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('tickets', 'address_points')
),
cells AS (
    SELECT 'tickets' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'address_points', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM address_points) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT layout.*,
    count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows
FROM layout
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
