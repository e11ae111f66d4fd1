SELECT *, (n + 0.01::DOUBLE) / (context_n + 0.01::DOUBLE * (SELECT count(*) FROM word_statistics)) AS prob,
    0.01::DOUBLE / (context_n + 0.01::DOUBLE * (SELECT count(*) FROM word_statistics)) AS unseen_prob
FROM (
    SELECT context, next_word, count(*) AS n, (sum(count(*)) OVER (PARTITION BY context))::BIGINT AS context_n
    FROM word_pairs GROUP BY context, next_word
)
