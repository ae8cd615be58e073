WITH merged AS MATERIALIZED {{bronze_ticket_upsert}}
SELECT *, summons_number IN (SELECT summons_number FROM merged WHERE merge_action <> 'kept') AS refreshed
FROM (WITH tickets AS (SELECT * FROM merged) SELECT * FROM {{gold_best_per_ticket}})
