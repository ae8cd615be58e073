-- The rows of written with their first house segment and bare street name.
-- s_k drops the words AV and PKY too, which s_k_with_av keeps.
SELECT * EXCLUDE (words),
    regexp_extract(trim(house_number, ' '), '^[^-]*') AS h_k,
    trim(regexp_replace(regexp_replace(words, 'a(AV|PKY)z', '', 'g'), '[^A-Z0-9 ]', '', 'g'), ' ') AS s_k,
    trim(regexp_replace(words, '[^A-Z0-9 ]', '', 'g'), ' ') AS s_k_with_av
FROM (
    SELECT *,
        regexp_replace(upper(street_name), '[\pL\p{Nd}_]+', 'a\0z', 'g')
            .regexp_replace('a(STREET|ST|AVENUE|AVE|ROAD|RD|PLACE|PL|DRIVE|DR|BLVD|LANE|LN|PKWY)z', '', 'g')
            .regexp_replace('a(EXPRESSWAY|EXP|TER|COURT|CT|TH|ND|WEST|EAST|NORTH|SOUTH|W|E|N|S)z', '', 'g') AS words
    FROM written
)
