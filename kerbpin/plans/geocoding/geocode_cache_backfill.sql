WITH latest AS (
    SELECT *, outcome IN ('hit', 'miss') AS answered, count(*) OVER (PARTITION BY address_text) AS requests
    FROM {{judged_requests}}
    QUALIFY row_number() OVER (PARTITION BY address_text ORDER BY answered DESC, request_id DESC) = 1
)
SELECT p.*,
    CASE WHEN answered THEN outcome WHEN NOT answered THEN 'failed' ELSE 'unasked' END AS status,
    CASE WHEN outcome = 'hit' THEN lat END AS lat,
    CASE WHEN outcome = 'hit' THEN lon END AS lon,
    coalesce(requests, 0) AS requests
FROM {{geocode_pending_addresses}} AS p
LEFT JOIN latest USING (address_text)
