-- uses: year_usage
WITH grouped AS (
    SELECT canonical_item_number, standard_cost, unnest(['all', 'category', 'segment']) AS dimension,
        unnest(['all', category, segment]) AS group_name
    FROM year_usage
), grid AS (
    SELECT *, (DATE '2023-01-01' + to_months(t::INT))::DATE AS month_start
    FROM (SELECT *, unnest(range(36)) AS t FROM grouped)
), months AS (
    SELECT dimension, group_name, month_start, t, coalesce(sum(clean_units), 0) AS units,
        coalesce(sum(clean_units * standard_cost), 0) AS usage_value
    FROM grid LEFT JOIN monthly_usage USING (canonical_item_number, month_start)
    GROUP BY ALL
)
SELECT * EXCLUDE (t),
    avg(units) OVER g + regr_slope(units, t) OVER g * (t - 17.5) AS trend_units,
    avg(usage_value) OVER g + regr_slope(usage_value, t) OVER g * (t - 17.5) AS trend_value,
    12 * regr_slope(units, t) OVER g / nullif(avg(units) OVER g, 0) AS unit_growth,
    12 * regr_slope(usage_value, t) OVER g / nullif(avg(usage_value) OVER g, 0) AS value_growth
FROM months
WINDOW g AS (PARTITION BY dimension, group_name)
