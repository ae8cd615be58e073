SELECT boro_norm,
    row_number() OVER (PARTITION BY boro_norm ORDER BY count(*) DESC, st_name_norm, h_num_addr)::INT AS place,
    st_name_norm,
    h_num_addr,
    count(*) AS ticket_count,
    count(*) FILTER (match_type = 'FUZZY') AS fuzzy_count
FROM {{gold_best_per_ticket}}
WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE'
GROUP BY boro_norm, st_name_norm, h_num_addr
QUALIFY place <= 20
