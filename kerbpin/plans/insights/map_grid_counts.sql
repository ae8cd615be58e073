SELECT cells_per_degree,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    count(*) AS ticket_count,
    count(*) FILTER (match_type = 'FUZZY') AS fuzzy_count,
    avg(longitude) AS mean_longitude,
    avg(latitude) AS mean_latitude
FROM (SELECT *, unnest([16, 128, 1024]) AS cells_per_degree FROM {{gold_best_per_ticket}})
WHERE issuer_type = 'OFFICER' AND abs(longitude) <= 180 AND abs(latitude) <= 90
GROUP BY ALL
