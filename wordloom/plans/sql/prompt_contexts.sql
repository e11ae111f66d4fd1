WITH
texts AS (SELECT DISTINCT prompt_id, coalesce(text, '') AS text FROM prompts),
pieces AS (
    SELECT prompt_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS word
    FROM (
        SELECT prompt_id, string_split_regex(regexp_replace(text, '[ \t-\r]+$', ''), '[ \t-\r]+') AS parts
        FROM texts WHERE NOT regexp_full_match(text, '[ \t-\r]+')
    )
),
encoded AS (
    SELECT prompt_id, list(coalesce(token, 0) ORDER BY pos) AS tokens
    FROM pieces LEFT JOIN saved_vocab USING (word) GROUP BY prompt_id
)
SELECT prompt_id, regexp_replace(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n', ' ', 'g') AS one_line,
    coalesce(len(tokens), 0)::INT AS n_tokens, tokens[-1] AS last_token,
    coalesce(tokens[greatest(len(tokens) - 3, 1):], []) AS ctx
FROM texts LEFT JOIN encoded USING (prompt_id)
