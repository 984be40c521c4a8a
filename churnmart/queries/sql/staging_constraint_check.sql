-- uses: declared_rules, rule_violations
SELECT
    table_name,
    rule,
    column_name,
    count(line) AS violations,
    sum(count(line)) OVER (PARTITION BY table_name) = 0 AS load_allowed
FROM declared_rules LEFT JOIN rule_violations USING (table_name, rule, column_name)
GROUP BY table_name, rule, column_name
