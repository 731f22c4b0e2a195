SELECT
    table_name, outcome,
    if(outcome = 'published', row_count, NULL) AS row_count,
    if(outcome = 'published', column_count, NULL) AS column_count,
    if(outcome = 'published', 0::BIGINT, NULL) AS version
FROM (SELECT *, $refresh_outcome AS outcome FROM $mart_totals)
