SELECT doc_id, line_no, win::INT AS win,
    list_transform(range(32), lambda i: if(len(tokens) > 1, embedding[i + 1]::DOUBLE + i % 2, 0)) AS features,
    tokens[least(win + 2, len(tokens))] AS label, len(tokens) > 1 AS valid
FROM (SELECT *, unnest(range(greatest(len(tokens) - 1, 1))) AS win FROM saved_lines WHERE held_out)
JOIN saved_vocab ON token = tokens[win + 1]
