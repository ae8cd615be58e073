WITH chosen_tickets AS (
    WITH written AS (
        SELECT * FROM tickets
        QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY street_name, house_number) = 1
    )
    SELECT * FROM {{bare_name_keys}}
),
known AS (WITH written AS (SELECT * FROM address_points) SELECT * FROM {{bare_name_keys}})
SELECT summons_number, house_number AS original_house, h_k, street_name AS original_street, s_k_with_av AS s_k
FROM chosen_tickets
ANTI JOIN known USING (h_k, s_k_with_av)
