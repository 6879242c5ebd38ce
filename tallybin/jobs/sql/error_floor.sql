-- uses: one_step_forecasts, demand_patterns
WITH errors AS (
    SELECT canonical_item_number, method, sum(abs(forecast - actual)) / sum(actual) AS wape
    FROM one_step_forecasts WHERE series = 'clean'
    GROUP BY ALL HAVING sum(actual) <> 0
), floors AS (SELECT canonical_item_number, min(wape) AS wape FROM errors GROUP BY ALL)
SELECT segment, count(*) AS item_count, quantile_cont(wape, 0.25) AS p25_wape, median(wape) AS median_wape,
    quantile_cont(wape, 0.75) AS p75_wape
FROM floors JOIN demand_patterns USING (canonical_item_number)
GROUP BY ALL
