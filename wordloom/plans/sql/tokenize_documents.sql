SELECT doc_id, line_no, generate_subscripts(words, 1)::INT - 1 AS pos, unnest(words) AS word
FROM document_lines
