WITH
steps AS (
    SELECT run_id, word, coalesce(token, -1) AS own,
        lag(coalesce(token, -1)) OVER (PARTITION BY sequence_id ORDER BY pos) AS previous
    FROM sequence_words
),
runs AS (SELECT run_id, count(*) AS n FROM sequences GROUP BY run_id)
SELECT run_id, n AS sequences, count(own) AS n_tokens, count(DISTINCT own) AS distinct_tokens,
    count(own) - count(word) AS blank_tokens, count(previous) AS pairs,
    count(DISTINCT [previous, own]) FILTER (previous IS NOT NULL) AS distinct_pairs,
    distinct_pairs / nullif(pairs, 0) AS pair_diversity
FROM runs LEFT JOIN steps USING (run_id) GROUP BY run_id, n
