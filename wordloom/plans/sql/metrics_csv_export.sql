WITH figures AS (
    SELECT run_id, epoch, any_value(started_at) AS started_at, any_value(n_lines) AS n_lines,
        any_value(base_rate * pow(rate_decay, epoch)) AS rate, avg(finite_loss) AS loss,
        coalesce(100 * sum(correct) / nullif(sum(samples), 0), 0) AS accuracy,
        count(*) AS n_batches, sum(samples) AS predictions,
        (max(epoch_us(logged_at)) - min(start_us)) // 1000 AS duration, count(DISTINCT shard) AS shards
    FROM batches JOIN training_runs USING (run_id) WHERE kept GROUP BY run_id, epoch
)
SELECT run_id, epoch, 'OUT-' || epoch_us(started_at) // 1000000 AS folder,
    concat(
        epoch, ', ', (rate + sign(rate) * 1e-12)::DECIMAL(38, 6), ', ', (loss + sign(loss) * 1e-12)::DECIMAL(38, 4),
        ', ', (accuracy + 1e-12)::DECIMAL(38, 2), ', ', n_batches, ', ', predictions, ', ', duration,
        ', ', shards, ', ', n_lines
    ) AS csv_line
FROM figures
