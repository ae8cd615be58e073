SELECT match_type,
    count(*) AS gold_rows,
    count(*) FILTER (issuer_type = 'OFFICER' AND match_type <> 'NONE') AS map_rows,
    count(DISTINCT summons_number) AS distinct_tickets
FROM {{cascade_rows}}
GROUP BY match_type
