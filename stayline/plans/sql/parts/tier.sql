CASE
    WHEN risk_score > 0 AND risk_score <= 0.3 THEN 'Low Risk'
    WHEN risk_score > 0.3 AND risk_score <= 0.6 THEN 'Medium Risk'
    WHEN risk_score > 0.6 AND risk_score <= 1 THEN 'High Risk'
END
