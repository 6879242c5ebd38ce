-- uses: purchase_lines, live_records
WITH observed AS (
    SELECT item_number, count(*) AS receipts,
        quantile_cont(lead_days, 0.5) AS median_days, quantile_cont(lead_days, 0.8) AS p80_days
    FROM purchase_lines WHERE received_date IS NOT NULL
    GROUP BY ALL
)
SELECT observed.*, if(receipts >= 3, round_even(p80_days, 0), NULL)::INT AS recommended_days,
    master_lead_time_days AS master_days, median_days - master_days AS gap_days,
    item_number IN (SELECT item_number FROM live_records) AND abs(gap_days) > 3 AS is_stale
FROM observed LEFT JOIN item_master USING (item_number)
