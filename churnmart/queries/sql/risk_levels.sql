-- Every score that the three signals can add up to.
SELECT unnest(scores) AS risk_score, risk_level
FROM (
    VALUES
        ([0], 'Low Risk'),
        ([20, 30], 'Moderate Risk'),
        ([50, 70], 'High-Risk'),
        ([80, 100], 'Elevated Risk')
) AS levels (scores, risk_level)
