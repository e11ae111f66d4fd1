WITH
trained AS (
    SELECT context, next_word, count(*) AS n
    FROM (SELECT unnest(words[1:len(words) - 1]) AS context, unnest(words[2:]) AS next_word FROM document_lines)
    GROUP BY ALL
),
contexts AS (SELECT context, sum(n)::DOUBLE AS context_n FROM trained GROUP BY context),
classes AS (SELECT count(DISTINCT word) + 1 FROM (SELECT unnest(words) AS word FROM document_lines)),
items AS (SELECT DISTINCT * FROM benchmark),
tested AS (
    SELECT item_id, unnest(words[1:len(words) - 1]) AS context, unnest(words[2:]) AS next_word
    FROM (
        SELECT item_id, string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t-\r]+') AS words
        FROM (SELECT item_id, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line FROM items)
    )
),
scored AS (
    SELECT item_id, count(*) AS n_pairs,
        avg(-ln((coalesce(n, 0) + 0.01) / (coalesce(context_n, 0) + 0.01 * (FROM classes)))) AS loss
    FROM tested LEFT JOIN trained USING (context, next_word) LEFT JOIN contexts USING (context) GROUP BY item_id
)
SELECT item_id, coalesce(n_pairs, 0) AS pairs, loss, exp(loss) AS perplexity
FROM (SELECT DISTINCT item_id FROM items) LEFT JOIN scored USING (item_id)
