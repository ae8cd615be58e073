WITH chosen_tickets AS (
    WITH written AS (SELECT * FROM tickets WHERE house_number IS NOT NULL)
    SELECT summons_number, h_k, s_k
    FROM {{bare_name_keys}}
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY s_k, h_k) = 1
)
SELECT * FROM chosen_tickets LEFT JOIN {{dedupe_addresses}} USING (h_k, s_k)
