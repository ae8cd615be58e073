WITH tickets AS MATERIALIZED {{bronze_ticket_ingest}}, address_points AS MATERIALIZED {{bronze_address_ingest}}
SELECT summons_number, boro_norm, match_type, latitude AS lat, longitude AS lon FROM {{map_ready_tickets}}
