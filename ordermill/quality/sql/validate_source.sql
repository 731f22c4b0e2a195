WITH counted AS (
    SELECT
        table_name, row_count,
        list(('not_null', column_name, null_count)) || list(('has_column', column_name, 0::BIGINT)) AS checks
    FROM $required_nulls
    GROUP BY table_name, row_count
)
SELECT * FROM $graded_findings
