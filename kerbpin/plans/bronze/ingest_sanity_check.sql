SELECT min(issue_date) AS min_date,
    max(issue_date) AS max_date,
    count(*) AS total_count,
    count(*) - count(summons_number) AS null_summons_rows,
    count(DISTINCT summons_number) AS distinct_summons,
    count(DISTINCT summons_number) FILTER (copies > 1) AS repeated_summons
FROM (SELECT issue_date, summons_number, count(*) OVER (PARTITION BY summons_number) AS copies FROM tickets)
