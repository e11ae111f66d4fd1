WITH placed AS (
    SELECT *, 64 * (sum(n) OVER (ORDER BY doc_id, line_no) - n) // sum(n) OVER () AS shard
    FROM (SELECT doc_id, line_no, greatest(len(words) - 1, 1) AS n FROM lines)
)
SELECT s.shard::INT AS shard, count(n) AS lines, coalesce(sum(n), 0)::BIGINT AS samples,
    ceil(coalesce(sum(n), 0) / 16)::BIGINT AS batches,
    min(doc_id) AS first_doc_id, first(line_no ORDER BY doc_id, line_no) AS first_line_no
FROM range(64) s(shard) LEFT JOIN placed ON placed.shard = s.shard
GROUP BY s.shard
