WITH numbered AS (
    SELECT address_text, outcome, row_number() OVER (PARTITION BY address_text ORDER BY request_id) AS attempt
    FROM {{judged_requests}}
    WHERE address_text IS NOT NULL
), texts AS (
    SELECT min(attempt) FILTER (outcome IN ('hit', 'miss')) AS answered_at, count(*) AS requests
    FROM numbered
    GROUP BY address_text
)
SELECT coalesce(answered_at, requests) AS attempts, count(answered_at) AS answered_texts,
    count(*) FILTER (answered_at IS NULL) AS unanswered_texts
FROM texts
GROUP BY attempts
