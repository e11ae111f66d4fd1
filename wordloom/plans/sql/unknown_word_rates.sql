SELECT doc_id, n_lines AS lines, words, unknown_words, unknown_words / words AS unknown_share, intact_lines, top_unknown
FROM (
    SELECT doc_id, count(DISTINCT line_no) AS n_lines, count(*) AS words, count(*) FILTER (NOT known) AS unknown_words,
        count(DISTINCT line_no) - count(DISTINCT line_no) FILTER (NOT known) AS intact_lines
    FROM saved_tokens GROUP BY doc_id
)
LEFT JOIN (
    SELECT doc_id, first(word ORDER BY n DESC, word) AS top_unknown
    FROM (SELECT doc_id, word, count(*) AS n FROM saved_tokens WHERE NOT known GROUP BY ALL) GROUP BY doc_id
) USING (doc_id)
