SELECT violation_code,
    count(*) AS ticket_rows,
    issuer_type,
    issuer_type = 'OFFICER'
        AND coalesce(try_cast(regexp_extract(violation_code, '^ *([0-9]{1,9}) *$', 1) AS INT), 0) IN (5, 7, 12, 36)
        AS misread
FROM {{keyed_tickets}}
GROUP BY violation_code, issuer_type
