WITH coded AS MATERIALIZED (SELECT * FROM {{keyed_tickets}} WHERE street_code1 NOT IN ('', '0')),
leaders AS (
    SELECT street_code1, boro_norm, st_name_norm, count(*) AS votes
    FROM coded
    SEMI JOIN {{silver_addresses}} ON st_name = st_name_norm AND boro_name = boro_norm AND st_name <> ''
    GROUP BY street_code1, boro_norm, st_name_norm
    QUALIFY row_number() OVER (PARTITION BY street_code1 ORDER BY votes DESC, boro_norm, st_name_norm) = 1
)
SELECT street_code1 AS street_code,
    CASE WHEN 4 * votes >= ticket_rows THEN boro_norm END AS boro_name,
    CASE WHEN 4 * votes >= ticket_rows THEN st_name_norm END AS st_name,
    coalesce(votes, 0) AS votes,
    ticket_rows
FROM (SELECT street_code1, count(*) AS ticket_rows FROM coded GROUP BY street_code1)
LEFT JOIN leaders USING (street_code1)
