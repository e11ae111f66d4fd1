WITH
needed AS (SELECT run_id, count(DISTINCT shard) * count(DISTINCT chunk_no) AS n FROM shard_rows GROUP BY run_id),
stored_epochs AS (
    SELECT run_id, epoch, count(*) FILTER (usable) = max(n) AS complete
    FROM shard_rows JOIN needed USING (run_id) GROUP BY run_id, epoch
),
points AS (
    SELECT run_id, count(epoch)::INT AS epochs_stored, (count(*) FILTER (complete))::INT AS epochs_complete,
        coalesce(max(epoch) FILTER (complete) + 1, 0) AS resume_epoch, max(epochs) AS planned
    FROM stored_epochs FULL JOIN training_runs USING (run_id) GROUP BY run_id
)
SELECT * EXCLUDE (planned), if(planned IS NULL, NULL, greatest(planned - resume_epoch, 0)) AS epochs_left FROM points
