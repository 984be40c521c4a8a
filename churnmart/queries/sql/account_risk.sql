-- uses: early_adoption, support_metrics, risk_levels
SELECT account_id, risk_score, risk_level
FROM early_adoption
LEFT JOIN support_metrics USING (account_id)
JOIN risk_levels ON risk_score = 50 * (1 - features_used_in_first_30d)
    + if(high_priority_tickets >= 3, 30, 0)
    + if(total_tickets > 10, 20, 0)
