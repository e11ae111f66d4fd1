WITH
grams AS (
    SELECT doc_id, line_no, pos, held_out, k, words[pos - k + 1:pos] AS context, words[pos + 1] AS word
    FROM (SELECT *, unnest(range(least(pos, 4) + 1)) AS k FROM (SELECT *, unnest(range(len(words))) AS pos FROM lines))
),
best AS (
    SELECT context, first(word ORDER BY n DESC, word) AS guess
    FROM (SELECT context, word, count(*) AS n FROM grams WHERE NOT held_out GROUP BY ALL) GROUP BY context
),
scored AS (
    SELECT window_size, word, max(k) FILTER (guess IS NOT NULL) AS longest, arg_max(guess, k) AS guess
    FROM (SELECT *, unnest(range(k, 5)) AS window_size FROM grams LEFT JOIN best USING (context) WHERE held_out)
    GROUP BY window_size, doc_id, line_no, pos, word
)
SELECT window_size::INT AS window_size, count(word) AS targets, count(*) FILTER (longest = window_size) AS full_context,
    count(*) FILTER (guess = word) AS correct, correct / nullif(targets, 0) AS accuracy
FROM range(5) sizes(window_size) LEFT JOIN scored USING (window_size)
GROUP BY window_size
