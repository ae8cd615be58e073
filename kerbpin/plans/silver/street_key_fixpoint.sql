WITH RECURSIVE passes (street_name, latest_key, extra_passes) AS (
    SELECT street_name, street_key, 0 FROM {{normalize_street_v7}} WHERE street_name IS NOT NULL
    UNION ALL
    (
        WITH spellings AS (SELECT *, latest_key AS spelling FROM passes)
        SELECT street_name, street_key, extra_passes + 1
        FROM spellings
        JOIN {{street_keys_v7}} USING (spelling)
        WHERE street_key <> latest_key
    )
)
SELECT street_name,
    arg_min(latest_key, extra_passes) AS first_key,
    arg_max(latest_key, extra_passes) AS stable_key,
    max(extra_passes) AS extra_passes
FROM passes
GROUP BY street_name
