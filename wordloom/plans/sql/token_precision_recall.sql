WITH
scored AS (SELECT run_id, epoch, coalesce(label, 0) AS truth, predicted AS guess FROM outputs WHERE usable),
counted AS (
    SELECT run_id, epoch, token, count(*) FILTER (token = truth) AS labelled,
        count(*) FILTER (token = guess) AS predicted, count(*) FILTER (truth = guess) AS hits
    FROM (SELECT *, unnest(list_distinct([truth, guess])) AS token FROM scored) GROUP BY ALL
)
SELECT *, hits / nullif(predicted, 0) AS token_precision, hits / nullif(labelled, 0) AS token_recall,
    2 * hits / (labelled + predicted) AS f1
FROM counted
