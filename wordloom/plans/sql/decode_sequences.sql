SELECT sequence_id, if(tokens IS NULL, NULL, coalesce(joined, '')) AS text,
    coalesce(len(tokens), 0)::INT AS n_tokens, coalesce(missing, 0)::INT AS n_unknown
FROM sequences
LEFT JOIN (
    SELECT sequence_id, string_agg(coalesce(word, ''), ' ' ORDER BY pos) AS joined, count(*) - count(word) AS missing
    FROM sequence_words GROUP BY sequence_id
) USING (sequence_id)
