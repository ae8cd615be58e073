WITH per_ticket AS (
    SELECT try_cast(regexp_extract(violation_code, '^ *([0-9]{1,9}) *$', 1) AS INT) AS code,
        summons_number,
        max(try_cast(regexp_extract(fine_amount, '^ *([0-9]{1,9}(\.[0-9]{1,2})?) *$', 1) AS DECIMAL(18, 2))) AS fine
    FROM tickets
    WHERE summons_number IS NOT NULL
    GROUP BY ALL
),
sheet AS (
    SELECT * FROM {{violation_codes_load}}
    QUALIFY row_number() OVER (PARTITION BY violation_code ORDER BY sheet_row DESC) = 1
)
SELECT code AS violation_code,
    sheet_row IS NOT NULL AS listed,
    description,
    count(*) AS ticket_count,
    count(fine) AS fined_count,
    coalesce(sum(fine), 0)::DECIMAL(28, 2) AS fine_total
FROM per_ticket
LEFT JOIN sheet ON sheet.violation_code = code
GROUP BY ALL
