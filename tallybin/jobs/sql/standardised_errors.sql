-- uses: own_errors
SELECT abc, (actual - forecast) / own_sd AS z
FROM weekly_forecasts JOIN own_errors USING (canonical_item_number)
WHERE phase = 'test' AND own_sd > 0
