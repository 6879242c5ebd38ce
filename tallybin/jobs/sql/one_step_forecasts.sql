-- uses: monthly_rates
SELECT series, canonical_item_number, member, t, actual,
    unnest(range(5)) AS method, unnest([naive, ma3, ses, croston, snaive]) AS forecast
FROM monthly_rates WHERE t >= 30
