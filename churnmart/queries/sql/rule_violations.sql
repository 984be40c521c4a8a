-- uses: staged_cells, declared_rules
SELECT table_name, rule, column_name, line
FROM staged_cells JOIN declared_rules USING (table_name, column_name)
WHERE own_id <> ''
QUALIFY CASE rule
    WHEN 'primary_key' THEN row_number() OVER (PARTITION BY table_name, rule, own_id) > 1
    WHEN 'not_null' THEN staged IS NULL
    WHEN 'max_length' THEN length(trimmed) > max_length
    ELSE is_unreadable
END
