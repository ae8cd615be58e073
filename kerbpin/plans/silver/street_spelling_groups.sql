WITH RECURSIVE written AS (
    SELECT upper(trim(street_name, ' ')) AS spelling, nullif(nullif(street_code1, ''), '0') AS code
    FROM tickets
    WHERE spelling NOT IN ('', 'UNKNOWN')
),
uses AS (SELECT DISTINCT spelling, code FROM written WHERE code IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.code, b.code AS other FROM uses AS a JOIN uses AS b USING (spelling)),
reachable (code, other) AS (
    SELECT code, other FROM links
    UNION
    SELECT reachable.code, links.other FROM reachable JOIN links ON links.code = reachable.other
),
members AS (
    SELECT spelling, count(*) AS ticket_rows, coalesce('code ' || min(first_code), spelling) AS component
    FROM written
    LEFT JOIN (SELECT code, min(other) AS first_code FROM reachable GROUP BY code) USING (code)
    GROUP BY spelling
)
SELECT spelling,
    first_value(spelling) OVER (PARTITION BY component ORDER BY ticket_rows DESC, spelling) AS group_name,
    count(*) OVER (PARTITION BY component) AS group_size
FROM members
