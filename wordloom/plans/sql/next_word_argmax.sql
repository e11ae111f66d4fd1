SELECT context, sum(seen)::BIGINT AS context_n, count(*) AS successors,
    first(next_word ORDER BY seen DESC, next_word) AS next_word, max(seen) AS n, sum(part * ln(1 / part)) AS entropy
FROM (
    SELECT context, next_word, count(*) AS seen, count(*) / sum(count(*)) OVER (PARTITION BY context) AS part
    FROM word_pairs GROUP BY context, next_word
)
GROUP BY context
