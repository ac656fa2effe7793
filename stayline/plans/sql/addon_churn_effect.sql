SELECT addon, contract, count(*) FILTER (answer = 'Yes') AS with_count,
    count(*) FILTER (answer = 'No') AS without_count,
    avg(if(churn = 'Yes', 1, 0)) FILTER (answer = 'Yes') AS churn_rate_with,
    avg(if(churn = 'Yes', 1, 0)) FILTER (answer = 'No') AS churn_rate_without,
    churn_rate_with / nullif(churn_rate_without, 0) AS relative_risk
FROM subscribers UNPIVOT INCLUDE NULLS (answer FOR addon IN (
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies))
GROUP BY addon, contract
