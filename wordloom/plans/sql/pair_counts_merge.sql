SELECT context, next_word, count(*) AS n, min(monday) AS first_week, max(monday) AS last_week,
    count(DISTINCT monday)::INT AS weeks
FROM (SELECT *, date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS monday FROM word_pairs)
GROUP BY ALL
