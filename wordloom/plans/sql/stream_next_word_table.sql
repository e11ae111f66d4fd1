SELECT context, sum(seen)::BIGINT AS context_n, first(next_word ORDER BY seen DESC, next_word) AS next_word,
    max(seen) AS n, max(latest) AS updated_at
FROM (SELECT context, next_word, count(*) AS seen, max(arrived_at) AS latest FROM word_pairs GROUP BY ALL)
GROUP BY context
