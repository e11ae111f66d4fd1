WITH RECURSIVE
unigrams AS (
    SELECT word AS next_word, count(*) / sum(count(*)) OVER () AS chance
    FROM occurrences WHERE NOT held_out GROUP BY word
),
bigrams AS (
    SELECT context, next_word, count(*) / sum(count(*)) OVER (PARTITION BY context) AS chance
    FROM word_pairs WHERE NOT held_out GROUP BY context, next_word
),
chances AS MATERIALIZED (
    SELECT 1 / (SELECT count(*) + 1 FROM unigrams) AS u, coalesce(unigrams.chance, 0) AS w, coalesce(bigrams.chance, 0) AS p
    FROM word_pairs LEFT JOIN unigrams USING (next_word) LEFT JOIN bigrams USING (context, next_word)
    WHERE held_out
),
mixes(round_no, w_uniform, w_word, w_pair) AS (
    SELECT 0, 1 / 3, 1 / 3, 1 / 3
    UNION ALL
    SELECT round_no + 1,
        (SELECT avg(w_uniform * u / (w_uniform * u + w_word * w + w_pair * p)) FROM chances),
        (SELECT avg(w_word * w / (w_uniform * u + w_word * w + w_pair * p)) FROM chances),
        (SELECT avg(w_pair * p / (w_uniform * u + w_word * w + w_pair * p)) FROM chances)
    FROM mixes WHERE round_no < 10
)
SELECT *, (SELECT avg(-ln(w_uniform * u + w_word * w + w_pair * p)) FROM chances) AS loss
FROM mixes WHERE EXISTS (FROM chances)
