-- uses: weekly_forecasts
WITH twice AS (SELECT * REPLACE (unnest([segment, 'all']) AS segment) FROM weekly_forecasts),
held_out AS (
    SELECT segment, sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape
    FROM twice WHERE phase = 'test' GROUP BY ALL
)
SELECT date_trunc('month', origin)::DATE AS period, segment, count(*) AS forecasts, count(actual) AS scored,
    sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS wape,
    sum(abs(base_forecast - actual)) / nullif(sum(actual), 0) AS baseline_wape,
    sum(forecast - actual) / nullif(sum(actual), 0) AS bias,
    any_value(held_out.wape) AS reference_wape
FROM twice LEFT JOIN held_out USING (segment)
WHERE phase = 'forward'
GROUP BY 1, 2
HAVING segment = 'all' OR scored >= 150
