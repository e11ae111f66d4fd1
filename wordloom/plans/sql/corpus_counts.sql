WITH
by_row AS (SELECT grouping(source) AS level, source, count(*) AS raw_rows FROM corpus_lines GROUP BY ROLLUP (source)),
by_line AS (
    SELECT grouping(source) AS level, source, count(*) AS n_lines, count(DISTINCT doc_id) AS docs,
        sum(greatest(len(words) - 1, 1))::BIGINT AS samples
    FROM lines GROUP BY ROLLUP (source)
),
by_word AS (
    SELECT grouping(source) AS level, source, count(*) AS words, count(DISTINCT word) AS distinct_words
    FROM occurrences GROUP BY ROLLUP (source)
)
SELECT r.level = 1 AS is_total, r.source, raw_rows, coalesce(n_lines, 0) AS lines, coalesce(docs, 0) AS docs,
    coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words, coalesce(samples, 0) AS samples
FROM by_row r
LEFT JOIN by_line l ON l.level = r.level AND l.source IS NOT DISTINCT FROM r.source
LEFT JOIN by_word w ON w.level = r.level AND w.source IS NOT DISTINCT FROM r.source
