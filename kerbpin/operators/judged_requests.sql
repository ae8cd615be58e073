SELECT request_id, address_text, delay_ms, lat, lon,
    CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status >= 500 THEN 'server_error'
        WHEN http_status <> 200 THEN 'refused'
        WHEN json_type(places) = 'ARRAY' AND json_array_length(places) = 0 THEN 'miss'
        WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN 'hit'
        ELSE 'unreadable'
    END AS outcome
FROM (
    SELECT *, try_cast(body AS JSON) AS places,
        try_cast(json_extract_string(places, '$[0].lat') AS DOUBLE) AS lat,
        try_cast(json_extract_string(places, '$[0].lon') AS DOUBLE) AS lon
    FROM geocoder_responses
)
