WITH spellings AS (SELECT street_name AS spelling FROM tickets)
SELECT spelling AS street_name, street_key FROM {{street_keys_v5}}
