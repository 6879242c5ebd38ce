-- uses: standardised_errors
WITH segments AS (
    SELECT segment, stddev_samp(actual - forecast) AS sd FROM weekly_forecasts WHERE phase = 'test' GROUP BY ALL
), factors AS (
    SELECT abc, quantile_cont(z, [0.98, 0.95, 0.90])[list_position(['A', 'B', 'C'], abc)] AS safety_factor
    FROM standardised_errors GROUP BY abc
)
SELECT canonical_item_number, abc, own_sd, coalesce(own_sd, sd, median(own_sd) OVER (), 0) AS error_sd,
    safety_factor
FROM own_errors LEFT JOIN segments USING (segment) LEFT JOIN factors USING (abc)
