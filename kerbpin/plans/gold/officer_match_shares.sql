SELECT match_type, count(*) AS officer_rows, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM {{cascade_rows}}
WHERE issuer_type = 'OFFICER'
GROUP BY match_type
