WITH points AS {{keyed_points}},
tried AS MATERIALIZED (
    SELECT row_number() OVER () AS ticket_row, street_name AS spelling, h_num_norm, boro_norm
    FROM {{keyed_tickets}}
    WHERE h_num_norm <> ''
),
street_keys AS MATERIALIZED (
    WITH spellings AS (SELECT spelling FROM points UNION SELECT spelling FROM tried)
    SELECT 'v5' AS rule_set, * FROM {{street_keys_v5}}
    UNION ALL SELECT 'v6', * FROM {{street_keys_v6}}
    UNION ALL SELECT 'v7', * FROM {{street_keys_v7}}
),
located AS (
    SELECT rule_set, street_key, h_num_addr AS h_num_norm, boro_name AS boro_norm
    FROM points JOIN street_keys USING (spelling)
    WHERE longitude IS NOT NULL
),
hits AS (
    SELECT rule_set, ticket_row, count(*) OVER (PARTITION BY ticket_row) AS rule_sets
    FROM (SELECT * FROM tried JOIN street_keys USING (spelling))
    SEMI JOIN located USING (rule_set, street_key, h_num_norm, boro_norm)
)
SELECT *, 100.0 * matched_rows / nullif(ticket_rows, 0) AS match_percent
FROM (
    SELECT rule_set,
        (SELECT count(*) FROM tried) AS ticket_rows,
        count(ticket_row) AS matched_rows,
        count(*) FILTER (rule_sets = 1) AS only_rows
    FROM (VALUES ('v5'), ('v6'), ('v7')) AS compared (rule_set)
    LEFT JOIN hits USING (rule_set)
    GROUP BY rule_set
)
