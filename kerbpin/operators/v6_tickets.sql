-- The ticket rows with house digits, with v6 keys and their borough under two alias lists.
WITH spellings AS (SELECT street_name AS spelling FROM tickets)
SELECT summons_number, street_key AS st_name, h_num_norm AS h_num, issuer_type,
    CASE WHEN tier <= 2 THEN borough ELSE 'UNKNOWN' END AS boro_name,
    coalesce(borough, 'UNKNOWN') AS extended_boro_name
FROM {{keyed_tickets}}
LEFT JOIN {{street_keys_v6}} ON spelling = street_name
LEFT JOIN {{county_aliases}} ON county = upper(violation_county)
WHERE h_num_norm <> ''
