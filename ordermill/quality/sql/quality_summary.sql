SELECT
    coalesce(table_name, 'ALL') AS table_name,
    count(*) FILTER (status = 'passed') AS passed,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'warning') AS warnings,
    count(*) FILTER (status = 'skipped') AS skipped,
    if(bool_or(status = 'failed'), 'failed', 'passed') AS verdict
FROM $quality_suite AS findings
GROUP BY ROLLUP (findings.table_name)
