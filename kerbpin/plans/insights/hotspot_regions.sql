WITH RECURSIVE cells AS MATERIALIZED (
    SELECT floor(lon * 1024)::BIGINT AS x, floor(lat * 1024)::BIGINT AS y, sum(ticket_rows)::BIGINT AS cell_rows
    FROM {{rows_per_location}}
    GROUP BY ALL
),
busy AS MATERIALIZED (SELECT * FROM cells WHERE cell_rows >= (SELECT avg(cell_rows) FROM cells)),
touching AS MATERIALIZED (
    SELECT [a.x, a.y] AS cell, [b.x, b.y] AS other
    FROM busy AS a
    JOIN busy AS b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
),
reachable (cell, other) AS (
    SELECT cell, other FROM touching
    UNION
    SELECT reachable.cell, touching.other FROM reachable JOIN touching ON touching.cell = reachable.other
)
SELECT region[1] AS cell_x, region[2] AS cell_y,
    count(*) AS cell_count, sum(cell_rows)::BIGINT AS ticket_rows, max(cell_rows) AS peak_rows
FROM busy
JOIN (SELECT cell, min(other) AS region FROM reachable GROUP BY cell) ON cell = [x, y]
GROUP BY region
