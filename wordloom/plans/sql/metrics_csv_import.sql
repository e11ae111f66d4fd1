WITH
split AS (
    SELECT path, generate_subscripts(parts, 1)::INT - 1 AS line_no, string_split(unnest(parts), ',') AS pieces
    FROM (SELECT path, string_split_regex(content, '\r\n|\r|\n') AS parts FROM metrics_files)
),
trimmed AS (
    SELECT *, list_transform(pieces, lambda f: trim(f, ' ' || chr(9))) AS fields,
        list_position(list_transform(pieces, lambda f: contains(f, 'Max Memory')), true) - 1 AS n
    FROM split
),
checked AS (
    SELECT *, coalesce(n IN (7, 9) AND list_bool_and(list_transform(fields[1:n], lambda f, i:
        regexp_full_match(f, if(i BETWEEN 2 AND 4, '[0-9]+\.[0-9]+|NaN', '[0-9]{1,18}')))), false) AS ok,
        if(ok, fields[1:n], NULL) AS v
    FROM trimmed
    WHERE fields <> [''] AND fields[1] <> 'Epoch' AND NOT contains(fields[1], 'Max Memory')
)
SELECT path, line_no,
    to_timestamp(try_cast(regexp_extract(path[instr(path, 'OUT-'):], '^OUT-([0-9]{1,10})/', 1) AS BIGINT)) AS started_at,
    ok, v[1]::BIGINT AS epoch, v[2]::DOUBLE AS learning_rate, v[3]::DOUBLE AS loss, v[4]::DOUBLE AS accuracy,
    v[5]::BIGINT AS batches, v[6]::BIGINT AS predictions, v[7]::BIGINT AS epoch_ms,
    v[8]::BIGINT AS shards, v[9]::BIGINT AS lines
FROM checked
