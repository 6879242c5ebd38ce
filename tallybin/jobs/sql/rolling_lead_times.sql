-- uses: forward_forecasts
WITH months AS (
    SELECT canonical_item_number, corrected_lead_days, make_date(2026, unnest(range(1, 7)), 1) AS month_start
    FROM item_attributes
), observed AS (
    SELECT m.*, count(lead_days) AS receipts,
        CASE WHEN receipts >= 3 THEN greatest(1, round_even(median(lead_days), 0)) END AS fresh
    FROM months m LEFT JOIN purchase_lines ON article = canonical_item_number AND NOT rush
        AND received_date >= month_start - 180 AND received_date < month_start
    GROUP BY 1, 2, 3
), rates AS (
    SELECT canonical_item_number, period AS month_start, forecast / (7 * h) AS d
    FROM forward_forecasts WHERE is_first
)
SELECT canonical_item_number, month_start, receipts,
    coalesce(last_value(fresh IGNORE NULLS) OVER (PARTITION BY canonical_item_number ORDER BY month_start),
        corrected_lead_days)::INT AS lead_days,
    coalesce(d, 0) * (lead_days - corrected_lead_days) AS level_shift
FROM observed LEFT JOIN rates USING (canonical_item_number, month_start)
