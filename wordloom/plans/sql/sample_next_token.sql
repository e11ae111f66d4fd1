WITH
scaled AS (
    SELECT *, exp(p / 0.7) / sum(exp(p / 0.7)) OVER own AS by_exp,
        pow(p, 1 / 0.7) / nullif(sum(pow(p, 1 / 0.7)) OVER own, 0) AS by_power
    FROM output_values WHERE NOT isnan(draw) WINDOW own AS (PARTITION BY sample_id)
),
summed AS (
    SELECT *, sum(by_exp) OVER so_far AS exp_sum, sum(by_power) OVER so_far AS power_sum
    FROM scaled WINDOW so_far AS (PARTITION BY sample_id ORDER BY token)
)
SELECT sample_id, coalesce(min(token) FILTER (exp_sum >= draw), 0) AS exp_token,
    coalesce(min(token) FILTER (power_sum >= draw), 0) AS power_token
FROM summed GROUP BY sample_id
