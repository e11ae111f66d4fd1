SELECT vocab_size, top_covered, first_covered,
    top_covered / (SELECT count(*) FROM occurrences) AS top_share,
    first_covered / (SELECT count(*) FROM occurrences) AS first_share
FROM (
    SELECT row_number() OVER w AS vocab_size, (sum(n) OVER w)::BIGINT AS top_covered
    FROM word_statistics WINDOW w AS (ORDER BY n DESC, word)
)
JOIN (
    SELECT row_number() OVER w AS vocab_size, (sum(n) OVER w)::BIGINT AS first_covered
    FROM word_statistics WINDOW w AS (ORDER BY first_place)
) USING (vocab_size)
