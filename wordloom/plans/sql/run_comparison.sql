WITH
scored AS (SELECT run_id, epoch, avg(finite_loss) AS loss FROM batches WHERE kept AND isfinite(loss) GROUP BY ALL),
runs AS (
    SELECT run_id, window_size, count(*)::INT AS epochs_scored,
        arg_min(loss, epoch) AS first_loss, arg_max(loss, epoch) AS last_loss,
        first(epoch ORDER BY loss, epoch) AS best_epoch, min(loss) AS best_loss
    FROM scored LEFT JOIN training_runs USING (run_id) GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY window_size ORDER BY best_loss) AS place FROM runs
