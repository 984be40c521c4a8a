-- uses: staged_cells, rule_violations
-- The staged rows that have an id and break no rule on their own, each as a map of its values.
SELECT table_name, map(list(column_name), list(value)) AS r
FROM staged_cells
ANTI JOIN (SELECT * FROM rule_violations WHERE rule <> 'primary_key') USING (table_name, line)
WHERE own_id <> ''
GROUP BY table_name, line
