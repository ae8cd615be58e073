SELECT summons_number, t.house_number, t.street_name, t.borough, latitude AS lat, longitude AS lon
FROM {{tickets_with_display_borough}} AS t
LEFT JOIN gazetteer AS g
    ON upper(trim(g.house_number, ' ')) = upper(trim(t.house_number, ' '))
    AND upper(trim(g.borough, ' ')) = upper(t.borough)
    AND regexp_replace(upper(trim(g.street_name, ' ')), '[^-A-Z0-9 ]', '', 'g')
        = regexp_replace(upper(trim(t.street_name, ' ')), '[^-A-Z0-9 ]', '', 'g')
