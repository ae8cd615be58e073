WITH official AS (SELECT DISTINCT boro_name, st_name FROM {{silver_addresses}} WHERE st_name <> ''),
unlisted AS (
    SELECT boro_norm, st_name_norm, count(*) AS ticket_rows
    FROM {{keyed_tickets}}
    ANTI JOIN official ON boro_name = boro_norm AND st_name = st_name_norm
    WHERE st_name_norm <> ''
    GROUP BY ALL
),
pairs AS (
    -- levenshtein counts bytes, so a pair's wide characters first become single lower-case letters.
    SELECT *,
        array_to_string(list_distinct(regexp_extract_all(st_name || st_name_norm, '[^\x00-\x7F]')), '') AS wide,
        levenshtein(
            translate(st_name, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz'),
            translate(st_name_norm, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz')
        )::INT AS edit_distance
    FROM unlisted
    JOIN official
        ON boro_name = boro_norm
        AND regexp_replace(st_name, '[^0-9]', '', 'g') = regexp_replace(st_name_norm, '[^0-9]', '', 'g')
        AND abs(length(st_name) - length(st_name_norm)) <= 2
)
SELECT boro_norm, st_name_norm, st_name AS suggestion, edit_distance, ticket_rows
FROM pairs
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY boro_norm, st_name_norm ORDER BY edit_distance, st_name) = 1
