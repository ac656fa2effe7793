count(*) FILTER (arm = 'offer') AS offer_count,
count(*) FILTER (arm = 'control') AS control_count,
avg(churned) FILTER (arm = 'offer') AS offer_churn_rate,
avg(churned) FILTER (arm = 'control') AS control_churn_rate,
control_churn_rate - offer_churn_rate AS churn_reduction,
sqrt(offer_churn_rate * (1 - offer_churn_rate) / offer_count
    + control_churn_rate * (1 - control_churn_rate) / control_count) AS standard_error,
coalesce(sum(offer_cost) FILTER (arm = 'offer'), 0) AS total_cost
