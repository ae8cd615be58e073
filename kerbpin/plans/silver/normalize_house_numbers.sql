SELECT house_number,
    ltrim(regexp_replace(house_number, '[^0-9]', '', 'g'), '0') AS digits_key,
    regexp_extract(trim(house_number, ' '), '^[^-]*') AS segment_key,
    regexp_replace(house_number, '[-[:space:]]', '', 'g') AS nodash_key,
    count(*) AS ticket_rows
FROM tickets
GROUP BY house_number
