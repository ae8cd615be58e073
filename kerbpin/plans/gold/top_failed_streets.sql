SELECT row_number() OVER (ORDER BY count(*) DESC, original_street)::INT AS place,
    original_street,
    count(*) AS failed_tickets
FROM {{match_failure_report}}
GROUP BY original_street
QUALIFY place <= 20
