WITH changes AS (SELECT * FROM {{bronze_ticket_ingest}} WHERE summons_number IS NOT NULL)
SELECT *,
    CASE WHEN summons_number IN (SELECT summons_number FROM tickets) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM changes
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM tickets ANTI JOIN changes USING (summons_number)
