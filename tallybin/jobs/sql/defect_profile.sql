-- uses: lead_time_stats, parameter_recommendations
WITH live_leads AS (FROM lead_time_stats SEMI JOIN live_records USING (item_number)),
stale_points AS (FROM parameter_recommendations WHERE is_stale),
weekdays AS (
    SELECT day, lower(dayname(DATE '2023-01-01' + day::INT)) AS name,
        (SELECT avg((isodow(txn_date) = day)::INT) FROM postings WHERE type = 'RECEIPT') AS share
    FROM range(1, 8) days(day)
)
SELECT 'lead_gap_over_3' AS metric, avg((abs(gap_days) > 3)::INT) AS metric_value FROM live_leads
UNION ALL SELECT 'lead_gap_over_7', avg((abs(gap_days) > 7)::INT) FROM live_leads
UNION ALL SELECT 'stale_gap_mean', avg(gap_days) FROM live_leads WHERE is_stale
UNION ALL SELECT 'stale_longer', avg((gap_days > 0)::INT) FROM live_leads WHERE is_stale
UNION ALL SELECT 'point_change_median', median(abs(gap_units)) FROM stale_points
UNION ALL SELECT 'point_too_low', avg((gap_units > 0)::INT) FROM stale_points
UNION ALL SELECT 'adjusted_to_moved',
    sum(if(type = 'ADJUST', abs(qty), 0)) / nullif(sum(abs(qty)) FILTER (is_movement), 0) FROM postings
UNION ALL SELECT 'vague_reasons', avg(is_catch_all::INT) FROM postings WHERE type = 'ADJUST'
UNION ALL SELECT 'receipts_' || name, share FROM weekdays
UNION ALL SELECT 'peak_weekday', first(day ORDER BY share DESC, day) FROM weekdays WHERE share IS NOT NULL
