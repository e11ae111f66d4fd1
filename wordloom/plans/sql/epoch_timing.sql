SELECT run_id, epoch, epoch_ms, 1000 * kept_samples / nullif(epoch_ms, 0) AS samples_per_second,
    slowest_shard, slowest_ms, wasted_ms
FROM (
    SELECT run_id, epoch, (max(epoch_us(logged_at)) - min(start_us)) // 1000 AS epoch_ms,
        sum(samples) FILTER (kept) AS kept_samples, coalesce(sum(took_ms) FILTER (NOT kept), 0)::BIGINT AS wasted_ms
    FROM batches GROUP BY run_id, epoch
)
JOIN (
    SELECT run_id, epoch, first(shard ORDER BY busy DESC, shard) AS slowest_shard, max(busy)::BIGINT AS slowest_ms
    FROM (SELECT run_id, epoch, shard, sum(took_ms) AS busy FROM batches WHERE kept GROUP BY ALL) GROUP BY ALL
) USING (run_id, epoch)
