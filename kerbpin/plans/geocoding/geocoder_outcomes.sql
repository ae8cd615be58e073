SELECT outcome, count(*) AS requests, 100 * count(*) / sum(count(*)) OVER () AS percent,
    count(*) FILTER (delay_ms > 5000) AS over_timeout,
    quantile_disc(delay_ms, 0.5) FILTER (delay_ms >= 0) AS median_ms,
    quantile_disc(delay_ms, 0.95) FILTER (delay_ms >= 0) AS p95_ms
FROM {{judged_requests}}
GROUP BY outcome
