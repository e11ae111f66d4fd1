SELECT run_id, epoch, count(DISTINCT shard)::INT AS shards, count(*) AS batches,
    sum(samples)::BIGINT AS predictions, sum(correct)::BIGINT AS correct,
    coalesce(sum(correct) / nullif(sum(samples), 0), 0) AS accuracy,
    count(*) - count(finite_loss) AS bad_batches, avg(finite_loss) AS loss,
    sum(finite_loss * samples) / nullif(sum(samples) FILTER (finite_loss IS NOT NULL), 0) AS sample_loss
FROM batches WHERE kept GROUP BY run_id, epoch
