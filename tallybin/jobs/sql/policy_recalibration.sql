-- uses: reorder_points, service_attainment
WITH factors AS (
    SELECT segment, sum(actual) / nullif(sum(base_forecast), 0) AS factor
    FROM forward_forecasts WHERE actual IS NOT NULL GROUP BY ALL
), renewed AS (
    SELECT *, coalesce(factor, bias_factor) AS new_bias, actual - base_forecast * new_bias AS residual
    FROM forward_forecasts LEFT JOIN factors USING (segment)
), own AS (
    SELECT canonical_item_number, count(residual) AS scored_rows, stddev_samp(residual) AS sd,
        if(sd < 1e-6, 0, sd) AS own_sd
    FROM renewed GROUP BY 1
), pooled AS (
    SELECT segment, stddev_samp(residual) AS segment_sd FROM renewed GROUP BY ALL
), losses AS (
    SELECT abc, step / 100 AS k, avg(greatest(residual / own_sd - step / 100, 0)) AS loss
    FROM renewed JOIN own USING (canonical_item_number) JOIN item_attributes USING (canonical_item_number),
        range(601) r(step)
    WHERE own_sd > 0 AND residual IS NOT NULL GROUP BY ALL
), sized AS (
    SELECT canonical_item_number, origin, a.segment, a.abc, criticality, scored_rows, bias_factor, new_bias,
        coalesce(own_sd, segment_sd, typical_sd, 0) AS error_sd,
        corrected_lead_days AS lead, base_forecast * new_bias / (7 * h) AS d,
        sqrt(2 * 365 * d * 35 / (0.25 * if(standard_cost > 0, standard_cost, 1))) AS economic,
        greatest(1, least(greatest(economic, 14 * d), 120 * d)) AS lot,
        (1 - unscheduled_share) * least(lead, booked_days) / greatest(lead, 1) AS v,
        sqrt(error_sd ^ 2 * lead / (7 * h) * greatest(0.05, 1 - v) + (d * lead_sd) ^ 2) AS spread,
        if(criticality = 'line', 0.01, 0.015) * lot / nullif(spread, 0) AS allowed
    FROM renewed JOIN pooled USING (segment) JOIN own USING (canonical_item_number)
    JOIN item_attributes a USING (canonical_item_number) JOIN policy_inputs USING (canonical_item_number),
        (SELECT median(own_sd) AS typical_sd FROM own)
    WHERE origin = '2026-06-29'
), buffered AS (
    SELECT *, if(spread = 0, 0, least(4, (SELECT min(k) FROM losses l WHERE l.abc = sized.abc AND loss <= allowed))) AS k
    FROM sized
)
SELECT canonical_item_number, segment, scored_rows, bias_factor AS old_bias, new_bias, error_sd, b.k, lot AS order_qty,
    b.k * spread AS safety_stock, d * lead + b.k * spread AS reorder_point, p.safety_stock AS old_safety_stock,
    p.reorder_point AS old_reorder_point, coalesce(worst_gap > 0.01, false) AS is_due
FROM buffered b JOIN reorder_points p USING (canonical_item_number, origin) JOIN service_attainment USING (criticality)
