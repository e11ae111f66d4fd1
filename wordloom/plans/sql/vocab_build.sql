SELECT word, row_number() OVER (ORDER BY first_place) - 1 AS token, n FROM word_statistics
