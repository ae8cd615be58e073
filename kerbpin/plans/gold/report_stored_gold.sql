WITH gold AS MATERIALIZED {{cascade_rows}}
SELECT 'total' AS section, 'gold' AS label, count(*) AS row_count, NULL::DOUBLE AS percentage FROM gold
UNION ALL
SELECT 'total', 'map', count(*), NULL FROM gold WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE'
UNION ALL
SELECT 'match_type', match_type, count(*), NULL FROM gold GROUP BY match_type
UNION ALL
SELECT 'officer', * FROM {{officer_match_shares}}
UNION ALL
SELECT 'failed_street', street_name, failed_rows, NULL FROM {{top_unmatched_streets}}
