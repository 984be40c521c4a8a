-- uses: month_end_mrr, calendar_months
WITH pairs AS (
    SELECT
        date_key,
        coalesce(sum(mrr) FILTER (month_end = first_day - 1), 0) AS opening,
        coalesce(sum(mrr) FILTER (month_end = last_day), 0) AS closing,
        bool_or(month_end < first_day) AS has_history
    FROM calendar_months LEFT JOIN month_end_mrr ON month_end <= last_day
    GROUP BY date_key, account_id
)
SELECT
    date_key,
    sum(opening) AS opening_mrr,
    sum(if(opening = 0 AND NOT has_history, closing, 0)) AS new_mrr,
    sum(if(opening = 0 AND has_history, closing, 0)) AS reactivation_mrr,
    sum(if(opening > 0 AND closing > opening, closing - opening, 0)) AS expansion_mrr,
    sum(if(closing > 0 AND closing < opening, opening - closing, 0)) AS contraction_mrr,
    sum(if(closing = 0, opening, 0)) AS churned_mrr,
    sum(closing) AS closing_mrr
FROM pairs
GROUP BY ALL
