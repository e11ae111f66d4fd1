SELECT run_id, epoch, coalesce(label, 0) AS label, predicted, count(*) AS n FROM outputs WHERE usable GROUP BY ALL
