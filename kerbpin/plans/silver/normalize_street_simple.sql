WITH written AS (SELECT DISTINCT street_name, '' AS house_number FROM tickets)
SELECT street_name,
    regexp_replace(upper(trim(street_name, ' ')), '[^-A-Z0-9 ]', '', 'g') AS basic_key,
    regexp_replace(street_name, '[^A-Z0-9]', '', 'g') AS compact_key,
    regexp_replace(upper(street_name), '[^A-Z0-9]', '', 'g') AS compact_folded_key,
    s_k_with_av AS bare_key,
    s_k AS suffix_strip_key
FROM {{bare_name_keys}}
