-- uses: weekly_forecasts
WITH deviations AS (
    SELECT canonical_item_number, stddev_samp(actual - forecast) FILTER (phase = 'test') AS sd
    FROM weekly_forecasts GROUP BY ALL
)
SELECT canonical_item_number, abc, segment, if(sd < 1e-6, 0, sd) AS own_sd
FROM deviations JOIN item_attributes USING (canonical_item_number)
