SELECT doc_id, line_no, array_to_string(words, ' ') AS line, array_to_string(words, ' ') <> raw AS changed
FROM lines
