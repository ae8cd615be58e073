-- Tickets with the borough name that bronze reports show.
SELECT *,
    CASE
        WHEN violation_county IN ('K', 'BK', 'Kings') THEN 'Brooklyn'
        WHEN violation_county IN ('Q', 'QN', 'Qns', 'Queens') THEN 'Queens'
        WHEN violation_county IN ('NY', 'MN', 'Manhattan') THEN 'Manhattan'
        WHEN violation_county IN ('BX', 'Bronx') THEN 'Bronx'
        WHEN violation_county IN ('R', 'ST', 'Rich', 'Staten Island') THEN 'Staten Island'
        ELSE 'Other/Unknown'
    END AS borough
FROM tickets
