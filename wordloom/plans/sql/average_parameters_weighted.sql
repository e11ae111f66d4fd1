SELECT run_id, epoch, chunk_no, max(n)::BIGINT AS samples, list(mean ORDER BY pos) AS weights
FROM (
    SELECT run_id, epoch, chunk_no, pos, sum(samples) AS n,
        if(sum(samples) = 0, avg(weight), sum(weight * samples) / sum(samples)) AS mean
    FROM usable_weights GROUP BY ALL
)
GROUP BY ALL
