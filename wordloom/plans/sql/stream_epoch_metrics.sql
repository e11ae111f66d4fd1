SELECT run_id, epoch, count(*) AS batches, sum(samples)::BIGINT AS predictions,
    coalesce(sum(correct) / nullif(sum(samples), 0), 0) AS accuracy, avg(finite_loss) AS loss,
    (count(DISTINCT shard) FILTER (attempt > 0))::INT AS retried_shards, max(logged_at) AS updated_at
FROM batches WHERE kept GROUP BY run_id, epoch
