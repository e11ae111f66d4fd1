WITH pooled AS (
    SELECT run_id, epoch, shard, iteration, flatten(list(coalesce(gradient, [])))::DOUBLE[] AS logged
    FROM (SELECT DISTINCT * FROM gradient_log WHERE iteration % 10 = 0) GROUP BY ALL
)
SELECT run_id, epoch, shard, iteration, len(good) AS n_values, len(logged) - len(good) AS n_bad,
    list_avg(good) AS grad_mean, list_max(good) AS grad_max, list_min(good) AS grad_min,
    sqrt(list_sum(list_transform(good, lambda g: g * g))) AS grad_norm
FROM (SELECT *, list_filter(logged, lambda g: isfinite(g)) AS good FROM pooled)
