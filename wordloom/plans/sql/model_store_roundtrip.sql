WITH flat AS (
    SELECT value, row_number() OVER (ORDER BY layer, is_bias, unit, pos) - 1 AS place
    FROM (
        SELECT layer, false AS is_bias, unit, generate_subscripts(weights, 1) AS pos, unnest(weights) AS value
        FROM saved_model
        UNION ALL
        SELECT layer, true, unit, 1, bias FROM saved_model
    )
)
SELECT 0 AS version, (place // 16384)::INT AS chunk_no, list(value ORDER BY place) AS weights
FROM flat GROUP BY chunk_no
