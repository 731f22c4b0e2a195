SELECT
    table_name,
    0::BIGINT AS version,
    row_count AS published_rows,
    coalesce(passed, 0) AS passed,
    coalesce(failed, 0) AS failed,
    coalesce(warnings, 0) AS warnings
FROM $mart_totals LEFT JOIN $quality_summary USING (table_name)
