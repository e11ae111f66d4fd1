SELECT run_id, epoch, chunk_no, max(n)::INT AS shards, list(mean ORDER BY pos) AS weights
FROM (SELECT run_id, epoch, chunk_no, pos, count(*) AS n, avg(weight) AS mean FROM usable_weights GROUP BY ALL)
GROUP BY ALL
