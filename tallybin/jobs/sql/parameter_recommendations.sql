-- uses: record_totals, abc_classes
WITH needs AS (
    SELECT item_number, coalesce(abc, 'C') AS abc, reorder_point,
        used * greatest(9, if(master_lead_time_days = 0, 21, master_lead_time_days)) / 1080 AS demand
    FROM live_records
    JOIN record_totals USING (item_number)
    LEFT JOIN abc_classes USING (canonical_item_number)
    WHERE used > 0
), buffered AS (
    SELECT *, round_even(
        CASE abc WHEN 'A' THEN 2.054 WHEN 'B' THEN 1.645 ELSE 1.282 END * sqrt(greatest(1, demand)), 0) AS safety
    FROM needs
)
SELECT item_number, abc, reorder_point AS old_reorder_point,
    round_even(demand + safety, 0) AS new_reorder_point, safety AS new_safety_stock,
    new_reorder_point - coalesce(reorder_point, 0) AS gap_units,
    abs(gap_units) >= 5 AND abs(gap_units) >= 0.30 * greatest(reorder_point, 1) AS is_stale
FROM buffered
