SELECT window_size, coalesce(array_to_string(taken[1:len(taken) - 1], ' '), '') AS context,
    taken[-1] AS next_word, count(*) AS n
FROM (
    SELECT window_size, words[win + 1:win + 1 + window_size] AS taken
    FROM (
        SELECT *, unnest(range(greatest(len(words) - window_size, 1))) AS win
        FROM (SELECT words, unnest([1, 4]) AS window_size FROM lines)
    )
)
GROUP BY ALL
