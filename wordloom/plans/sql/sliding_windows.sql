SELECT doc_id, line_no, win::INT AS win, taken[1:len(taken) - 1] AS ctx, taken[-1] AS label
FROM (
    SELECT *, tokens[win + 1:win + 5] AS taken
    FROM (SELECT *, unnest(range(greatest(len(tokens) - 4, 1))) AS win FROM saved_lines)
)
