SELECT a.*, count(boro_norm) AS ticket_rows, count(boro_norm) * (point_rows - 1) AS extra_rows
FROM (
    SELECT st_name, h_num_addr, boro_name, count(*) AS point_rows, count(longitude) AS located_rows
    FROM {{silver_addresses}}
    WHERE st_name IS NOT NULL AND h_num_addr IS NOT NULL AND boro_name IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
) AS a
LEFT JOIN {{keyed_tickets}} ON st_name = st_name_norm AND h_num_addr = h_num_norm AND boro_name = boro_norm
GROUP BY st_name, h_num_addr, boro_name, point_rows, located_rows
