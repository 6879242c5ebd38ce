-- uses: live_records, daily_balances, daily_counts
WITH ends AS (
    SELECT item_number, last_day(DATE '2023-01-01' + to_months(unnest(range(42))::INT)) AS as_of FROM live_records
)
SELECT e.*, coalesce(balance, 0) AS balance, count_date AS last_count_date, count_variance
FROM ends e
ASOF LEFT JOIN daily_balances b ON b.item_number = e.item_number AND as_of >= txn_date
ASOF LEFT JOIN daily_counts c ON c.item_number = e.item_number AND as_of >= count_date
