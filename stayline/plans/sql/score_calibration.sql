WITH {{outcomes}}
SELECT list_filter(range(1, 11), lambda k: risk_score <= k / 10)[1]::INTEGER AS bin_no,
    count(*) AS customer_count, avg(risk_score) AS mean_score, avg(churned) AS churn_rate,
    avg(pow(risk_score - churned, 2)) AS brier_score
FROM outcomes GROUP BY 1
