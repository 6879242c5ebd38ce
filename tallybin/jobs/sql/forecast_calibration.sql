-- uses: weekly_forecasts
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY phase) AS n,
        row_number() OVER (PARTITION BY phase ORDER BY round(forecast, 6), canonical_item_number, origin) AS r
    FROM weekly_forecasts WHERE actual IS NOT NULL AND round(forecast, 6) > 0
)
SELECT phase, if(n = 1, 1, greatest(1, ceil(10 * (r - 1) / (n - 1))))::INT AS decile, count(*) AS row_count,
    avg(forecast) AS mean_forecast, avg(actual) AS mean_actual
FROM ranked
GROUP BY ALL
