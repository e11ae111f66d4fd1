SELECT run_id, shard, epoch, attempt, iteration, loss AS score,
    first_value(finite_loss IGNORE NULLS) OVER newest_first AS finite_score
FROM batches
WINDOW newest_first AS (
    PARTITION BY run_id, shard ORDER BY epoch DESC, attempt DESC, iteration DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER newest_first = 1
