WITH {{counted_contacts}}
SELECT campaign, {{lift_measures}}
FROM counted GROUP BY campaign
