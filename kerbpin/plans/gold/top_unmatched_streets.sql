SELECT row_number() OVER (ORDER BY count(*) DESC, street_name)::INT AS place, street_name, count(*) AS failed_rows
FROM {{cascade_rows}}
WHERE issuer_type = 'OFFICER' AND match_type = 'NONE'
GROUP BY street_name
QUALIFY place <= 10
