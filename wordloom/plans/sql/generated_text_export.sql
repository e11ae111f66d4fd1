SELECT sequence_id, run_id, concat('Generated text:', text, ' ', regexp_replace(joined, ' +', ' ', 'g')) AS output
FROM sequences
LEFT JOIN (
    SELECT sequence_id, string_agg(coalesce(word, ''), ' ' ORDER BY pos) AS joined FROM sequence_words GROUP BY ALL
) USING (sequence_id)
LEFT JOIN (SELECT DISTINCT prompt_id, text FROM prompts) USING (prompt_id)
WHERE tokens IS NOT NULL
