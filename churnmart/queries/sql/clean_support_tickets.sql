SELECT * EXCLUDE (created_at) REPLACE (lower(trim(priority, ' ')) AS priority)
FROM raw_support_tickets
WHERE submitted_at IS NOT NULL
