SELECT violation_county,
    count(*) AS ticket_rows,
    CASE WHEN tier <= 1 THEN borough ELSE 'UNKNOWN' END AS fuzzy_borough,
    CASE WHEN tier <= 2 THEN borough ELSE 'UNKNOWN' END AS silver_borough,
    CASE WHEN tier <= 3 THEN borough ELSE 'UNKNOWN' END AS extended_borough
FROM tickets
LEFT JOIN {{county_aliases}} ON county = upper(violation_county)
GROUP BY ALL
