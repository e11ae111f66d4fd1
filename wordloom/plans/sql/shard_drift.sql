SELECT run_id, epoch, shard, count(*) AS n_weights, sqrt(sum(gap * gap)) AS distance, max(abs(gap)) AS max_gap
FROM (SELECT *, weight - avg(weight) OVER (PARTITION BY run_id, epoch, chunk_no, pos) AS gap FROM usable_weights)
GROUP BY ALL
