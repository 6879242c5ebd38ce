-- uses: forward_forecasts, policy_inputs, error_scale, loss_table
WITH sized AS (
    SELECT canonical_item_number, origin, a.abc, corrected_lead_days AS lead, forecast / (7 * h) AS d,
        sqrt(2 * 365 * d * 35 / (0.25 * if(standard_cost > 0, standard_cost, 1))) AS economic,
        greatest(1, least(greatest(economic, 14 * d), 120 * d)) AS order_qty,
        (1 - unscheduled_share) * least(lead, booked_days) / greatest(lead, 1) AS v,
        sqrt(error_sd ^ 2 * lead / (7 * h) * greatest(0.05, 1 - v) + (d * lead_sd) ^ 2) AS sigma,
        if(criticality = 'line', 0.01, 0.015) * order_qty / nullif(sigma, 0) AS allowed
    FROM forward_forecasts
    JOIN item_attributes a USING (canonical_item_number)
    JOIN policy_inputs USING (canonical_item_number)
    JOIN error_scale USING (canonical_item_number)
), buffered AS (
    SELECT *, if(sigma = 0, 0, least(4, (
        SELECT min(k) FROM loss_table l WHERE l.abc = sized.abc AND empirical_loss <= allowed))) AS k
    FROM sized
)
SELECT canonical_item_number, origin, order_qty, sigma, k, k * sigma AS safety_stock,
    d * lead + safety_stock AS reorder_point, reorder_point - v * d * lead AS level
FROM buffered
