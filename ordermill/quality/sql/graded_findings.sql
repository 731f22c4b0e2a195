-- Turns counted, which the enclosing statement defines with a list of checks per table, into findings.
SELECT
    table_name,
    one[1] AS rule,
    one[2] AS column_name,
    one[3]::BIGINT AS violations,
    row_count,
    CASE
        WHEN violations IS NULL THEN 'skipped'
        WHEN violations = 0 THEN 'passed'
        WHEN rule = 'range' THEN 'warning'
        ELSE 'failed'
    END AS status
FROM (
    SELECT table_name, row_count, unnest(list_append(checks, ('non_empty', '*', (row_count = 0)::BIGINT))) AS one
    FROM counted
)
