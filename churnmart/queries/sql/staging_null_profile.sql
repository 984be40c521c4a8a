-- uses: declared_columns, staged_cells
SELECT table_name, column_name, count(line) - count(staged) AS null_count
FROM declared_columns LEFT JOIN staged_cells USING (table_name, column_name)
GROUP BY ALL
