-- uses: monthly_rates, item_attributes
SELECT canonical_item_number, origin, greatest(1, round_even(corrected_lead_days / 30, 0))::INT AS h,
    list_sum(y[t + 1:t + h]) AS actual, naive * h AS naive, list_sum(y[t - 11:t - 12 + h]) AS snaive,
    ma3 * h AS ma3, ma6 * h AS ma6, ses * h AS ses, croston * h AS croston
FROM monthly_rates LEFT JOIN item_attributes USING (canonical_item_number)
WHERE series = 'clean' AND t BETWEEN 31 - h AND 42 - h
