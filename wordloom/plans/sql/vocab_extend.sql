SELECT word, token, false AS is_new, coalesce(n, 0) AS n
FROM saved_vocab LEFT JOIN word_statistics USING (word)
UNION ALL
SELECT word, (SELECT max(token) FROM saved_vocab) + row_number() OVER (ORDER BY first_place), true, n
FROM word_statistics ANTI JOIN saved_vocab USING (word)
