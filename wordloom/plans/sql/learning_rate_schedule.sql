SELECT run_id, epoch::INT AS epoch, base * pow(decay, epoch) AS learning_rate, base * pow(decay, planned) AS end_rate
FROM (
    SELECT run_id, coalesce(epochs, 5) AS planned, coalesce(base_rate, 0.005) AS base,
        coalesce(rate_decay, 0.9) AS decay, unnest(range(coalesce(epochs, 5))) AS epoch
    FROM training_runs
)
