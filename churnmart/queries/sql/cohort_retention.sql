-- uses: signup_cohort
SELECT
    cohort_month,
    age::INT AS age_months,
    count(*) AS cohort_accounts,
    count(*) FILTER (cohort_age IS NULL OR cohort_age > age) AS retained_accounts,
    retained_accounts / cohort_accounts AS retention_rate
FROM signup_cohort, range(cohort_number + 1) AS ages (age)
GROUP BY cohort_month, age
