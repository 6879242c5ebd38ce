-- uses: one_step_forecasts
WITH chosen AS (
    SELECT series, canonical_item_number, member, method
    FROM one_step_forecasts WHERE series <> 'clean'
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY series, canonical_item_number, member
        ORDER BY if(sum(actual) = 0, 0, round(sum(abs(forecast - actual)), 6)), method) = 1
), months AS (
    SELECT canonical_item_number, t, sum(actual) FILTER (series = 'joint') AS actual,
        sum(forecast) FILTER (series = 'joint') AS joint, sum(forecast) FILTER (series = 'record') AS separate
    FROM one_step_forecasts NATURAL JOIN chosen
    GROUP BY 1, 2
), gains AS (
    SELECT canonical_item_number, sum(abs(separate - actual)) / sum(actual) AS wape_before,
        sum(abs(joint - actual)) / sum(actual) AS wape_after,
        round(1 - wape_after / nullif(wape_before, 0), 6) AS gain
    FROM months
    GROUP BY 1 HAVING sum(actual) > 0
)
SELECT *, median(gain) OVER () AS median_gain, avg((gain <= 0.02)::INT) OVER () AS flat_share FROM gains
