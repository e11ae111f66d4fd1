WITH
lines AS (
    SELECT *, string_split_regex(line, '[ \t-\r]+') AS words,
        ('0x' || substr(md5(doc_id || ':' || line_no), 1, 8))::BIGINT % 100 >= 80 AS held_out
    FROM (
        SELECT DISTINCT * REPLACE (regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line), line AS raw
        FROM corpus_lines
    )
    WHERE line <> ''
),
occurrences AS (
    SELECT doc_id, line_no, source, held_out, written_at, arrived_at, len(words) AS line_length,
        generate_subscripts(words, 1)::INT - 1 AS pos, unnest(words) AS word
    FROM lines
),
word_pairs AS (
    SELECT *, word AS context, lead(word) OVER (PARTITION BY doc_id, line_no ORDER BY pos) AS next_word
    FROM occurrences
    QUALIFY next_word IS NOT NULL
),
word_statistics AS (
    SELECT word, count(*) AS n, min([doc_id, line_no, pos]) AS first_place FROM occurrences GROUP BY word
),
commonest_words AS (
    SELECT word, row_number() OVER (ORDER BY first_place) - 1 AS token, n, freq_rank
    FROM (SELECT *, (row_number() OVER (ORDER BY n DESC, first_place))::INT AS freq_rank FROM word_statistics)
    WHERE freq_rank <= 3000
),
saved_tokens AS (
    SELECT o.*, coalesce(token, 0) AS token, token IS NOT NULL AS known
    FROM occurrences o LEFT JOIN saved_vocab USING (word)
),
saved_lines AS (
    SELECT doc_id, line_no, held_out, list(token ORDER BY pos) AS tokens FROM saved_tokens GROUP BY ALL
),
document_lines AS (
    SELECT doc_id, line_no, string_split_regex(line, '[ \t-\r]+') AS words
    FROM (
        SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no,
            regexp_replace(unnest(parts), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
        FROM (SELECT doc_id, string_split_regex(text, '\r\n|\r|\n') AS parts FROM documents)
    )
    WHERE line <> ''
),
file_lines AS (
    SELECT * FROM (
        SELECT file_id, path, generate_subscripts(parts, 1) - 1 AS line_no,
            regexp_replace(unnest(parts), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
        FROM (
            SELECT *, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS parts
            FROM text_files
        )
    )
    WHERE line <> ''
),
batches AS (
    SELECT *, attempt = max(attempt) OVER (PARTITION BY run_id, epoch, shard) AS kept,
        if(isfinite(loss), loss, NULL) AS finite_loss,
        epoch_us(logged_at) - took_ms::BIGINT * 1000 AS start_us
    FROM (SELECT DISTINCT * FROM batch_log)
),
shard_rows AS (
    SELECT *, coalesce(
        len(weights) > 0
        AND len(list_filter(weights, lambda w: isfinite(w))) = len(weights)
        AND len(weights) = max(len(weights)) OVER (PARTITION BY run_id, epoch, chunk_no), false) AS usable
    FROM (SELECT DISTINCT * FROM shard_weights)
),
usable_weights AS (
    SELECT run_id, epoch, shard, chunk_no, greatest(coalesce(samples, 0), 0) AS samples,
        generate_subscripts(weights, 1) AS pos, unnest(weights)::DOUBLE AS weight
    FROM shard_rows
    WHERE usable
),
outputs AS (
    SELECT *, list_position(probs, list_max(probs))::BIGINT - 1 AS predicted,
        coalesce(len(probs) > 0 AND len(list_filter(probs, lambda p: p BETWEEN 0 AND 1)) = len(probs), false) AS usable
    FROM (SELECT DISTINCT * FROM prediction_log)
),
output_values AS (
    SELECT sample_id, draw, generate_subscripts(probs, 1) - 1 AS token, unnest(probs)::DOUBLE AS p
    FROM outputs
    WHERE usable
),
sequences AS (SELECT DISTINCT * FROM sampled_tokens),
sequence_words AS (
    SELECT s.*, word
    FROM (SELECT sequence_id, run_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM sequences) s
    LEFT JOIN saved_vocab USING (token)
)
