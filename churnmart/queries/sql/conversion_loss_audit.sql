-- uses: declared_columns, staged_cells
WITH frequencies AS (
    SELECT table_name, column_name, trimmed, is_unreadable, count(*) AS n
    FROM staged_cells
    WHERE trimmed <> ''
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS filled_values,
    coalesce(sum(n) FILTER (is_unreadable), 0)::BIGINT AS unreadable_values,
    first(trimmed ORDER BY n DESC, trimmed) FILTER (is_unreadable) AS commonest_unreadable,
    coalesce(max(n) FILTER (is_unreadable), 0) AS commonest_count
FROM declared_columns LEFT JOIN frequencies USING (table_name, column_name)
WHERE kind <> 'text'
GROUP BY ALL
