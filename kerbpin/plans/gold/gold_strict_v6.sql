SELECT summons_number, a.*
FROM {{v6_tickets}} AS t
JOIN {{v6_addresses}} AS a ON a.st_name = t.st_name AND a.h_num = t.h_num AND a.boro_name = t.extended_boro_name
