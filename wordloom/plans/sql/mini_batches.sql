WITH numbered AS (
    SELECT doc_id, line_no, win::INT AS win,
        if(len(tokens) = 1, -1, tokens[win + 1]) AS context, tokens[least(win + 2, len(tokens))] AS label,
        (row_number() OVER (PARTITION BY doc_id ORDER BY line_no, win) - 1) // 16 AS batch
    FROM (SELECT *, unnest(range(greatest(len(tokens) - 1, 1))) AS win FROM saved_lines)
)
SELECT doc_id, batch, count(*)::INT AS samples, min(line_no) AS first_line_no,
    first(win ORDER BY line_no, win) AS first_win,
    list(context ORDER BY line_no, win) AS contexts, list(label ORDER BY line_no, win) AS labels
FROM numbered GROUP BY doc_id, batch
