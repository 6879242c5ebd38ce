-- uses: weekly_usage
WITH loads AS (
    SELECT canonical_item_number, date_trunc('week', txn_date)::DATE AS week_start,
        min((txn_date > DATE '2025-11-30')::INT + (txn_date > DATE '2026-03-31')::INT) AS first_load
    FROM postings JOIN live_records USING (item_number)
    WHERE used IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM weekly_usage JOIN loads USING (canonical_item_number, week_start)
