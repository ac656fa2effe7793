WITH {{discrete_cells}},
crossed AS (
    SELECT column_name, count(*) AS size, sum(churned) AS churners, sum(1 - churned) AS stayers,
        size * sum(sum(churned)) OVER w / sum(count(*)) OVER w AS expected_churners,
        size * sum(sum(1 - churned)) OVER w / sum(count(*)) OVER w AS expected_stayers
    FROM cells GROUP BY column_name, level
    WINDOW w AS (PARTITION BY column_name)
)
SELECT column_name, count(*) AS level_count,
    coalesce(sum(pow(churners - expected_churners, 2) / nullif(expected_churners, 0)
        + pow(stayers - expected_stayers, 2) / nullif(expected_stayers, 0)), 0) AS chi_square,
    sqrt(chi_square / sum(size)) AS cramers_v
FROM crossed GROUP BY column_name
