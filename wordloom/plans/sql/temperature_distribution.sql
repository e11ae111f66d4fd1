SELECT *, sum(prob) OVER (PARTITION BY sample_id ORDER BY token) AS cumulative
FROM (
    SELECT sample_id, token, exp(p / 0.7) / sum(exp(p / 0.7)) OVER (PARTITION BY sample_id) AS prob FROM output_values
)
