SELECT run_id, epoch, count(*) FILTER (usable) AS predictions, count(*) FILTER (NOT usable) AS skipped,
    count(*) FILTER (usable AND predicted = coalesce(label, 0)) AS correct,
    coalesce(correct / nullif(predictions, 0), 0) AS accuracy
FROM outputs GROUP BY run_id, epoch
