SELECT doc_id, line_no, list(token ORDER BY pos) AS tokens, count(*)::INT AS n_tokens
FROM occurrences
JOIN (SELECT word, row_number() OVER (ORDER BY first_place) - 1 AS token FROM word_statistics) USING (word)
GROUP BY doc_id, line_no
