-- uses: declared_columns, staged_cells
SELECT
    table_name,
    column_name,
    count(trimmed) AS non_null_values,
    max(length(trimmed))::INT AS max_length,
    count(DISTINCT trimmed) AS distinct_values
FROM declared_columns LEFT JOIN staged_cells USING (table_name, column_name)
GROUP BY ALL
