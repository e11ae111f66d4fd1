WITH
trained AS (SELECT context, next_word, count(*) AS n FROM word_pairs WHERE NOT held_out GROUP BY ALL),
contexts AS (
    SELECT context, sum(n) AS context_n, first(next_word ORDER BY n DESC, next_word) AS best FROM trained GROUP BY ALL
),
known AS (SELECT DISTINCT word FROM occurrences WHERE NOT held_out),
majority AS (SELECT next_word FROM trained GROUP BY next_word ORDER BY sum(n) DESC, next_word LIMIT 1),
scored AS (
    SELECT next_word, best, next_word NOT IN (FROM known) AS is_unknown,
        -ln((coalesce(n, 0) + 0.01) / (coalesce(context_n, 0)::DOUBLE + 0.01 * (SELECT count(*) + 1 FROM known))) AS cost
    FROM word_pairs LEFT JOIN trained USING (context, next_word) LEFT JOIN contexts USING (context)
    WHERE held_out
)
SELECT count(*) AS pairs, avg(cost) AS loss, exp(avg(cost)) AS perplexity,
    avg((next_word IS NOT DISTINCT FROM best)::INT) AS accuracy,
    avg((next_word IS NOT DISTINCT FROM (FROM majority))::INT) AS majority_accuracy,
    avg(is_unknown::INT) AS unknown_share
FROM scored
