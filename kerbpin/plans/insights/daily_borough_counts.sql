SELECT
    CASE
        WHEN regexp_matches(issue_date, '^(../../)?0000') THEN NULL
        WHEN regexp_matches(issue_date, '^\d{4}-\d\d-\d\d(T|$)') THEN try_cast(issue_date[:10] AS DATE)
        WHEN regexp_full_match(issue_date, '\d\d/\d\d/\d{4}') THEN try_strptime(issue_date, '%m/%d/%Y')::DATE
    END AS issue_day,
    boro_norm AS borough,
    issuer_type,
    count(*) AS ticket_rows,
    count(DISTINCT summons_number) AS ticket_count
FROM {{keyed_tickets}}
GROUP BY ALL
