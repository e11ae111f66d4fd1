WITH encoded AS (
    SELECT doc_id, line_no, held_out, list(coalesce(token, 0) ORDER BY pos) AS tokens
    FROM occurrences LEFT JOIN commonest_words USING (word) GROUP BY ALL
)
SELECT doc_id, line_no, win::INT AS win, taken[1:len(taken) - 1] AS ctx, taken[-1] AS label, held_out
FROM (
    SELECT *, tokens[win + 1:win + 2] AS taken
    FROM (SELECT *, unnest(range(greatest(len(tokens) - 1, 1))) AS win FROM encoded)
)
