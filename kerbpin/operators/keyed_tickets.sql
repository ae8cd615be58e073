-- Every ticket row with its match keys and issuer type.
WITH spellings AS (SELECT street_name AS spelling FROM tickets)
SELECT tickets.*,
    street_key AS st_name_norm,
    ltrim(regexp_replace(house_number, '[^0-9]', '', 'g'), '0') AS h_num_norm,
    coalesce(borough, 'UNKNOWN') AS boro_norm,
    CASE WHEN violation_code IN ('5', '7', '12', '36') THEN 'CAMERA' ELSE 'OFFICER' END AS issuer_type
FROM tickets
LEFT JOIN {{street_keys_v7}} ON spelling = street_name
LEFT JOIN {{county_aliases}} ON county = upper(violation_county) AND tier = 1
