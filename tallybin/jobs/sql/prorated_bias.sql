-- uses: forward_forecasts
WITH watched AS (FROM daily_positions WHERE scenario = 'as_is'),
observed AS (
    SELECT segment, forecast * least(7 * h, DATE '2026-07-01' - origin) / (7 * h) AS expected, (
        SELECT coalesce(sum(demand), 0) FROM watched
        WHERE item_number = canonical_item_number
            AND position_date BETWEEN origin AND least(origin + 7 * h - 1, DATE '2026-06-30')
    ) AS seen
    FROM forward_forecasts WHERE canonical_item_number IN (SELECT item_number FROM watched)
)
SELECT segment, count(*) AS forecasts, sum(expected) AS forecast_units, sum(seen) AS actual_units,
    CASE WHEN actual_units > 0 THEN forecast_units / actual_units - 1 END AS bias
FROM observed
GROUP BY 1
