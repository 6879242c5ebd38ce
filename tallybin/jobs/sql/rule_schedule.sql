-- uses: forward_forecasts, policy_inputs
WITH sized AS (
    SELECT canonical_item_number, origin, 7 * w.h AS horizon_days, lead_days, s52 / 364 AS d,
        CASE abc WHEN 'A' THEN 2.05 WHEN 'B' THEN 1.64 ELSE 1.28 END
            * sqrt(greatest(1, d * lead_days) + (d * lead_sd) ^ 2) AS safety,
        (1 - unscheduled_share) * least(lead_days, release_days) / greatest(lead_days, 1) AS visible
    FROM forward_forecasts
    JOIN weekly_features w USING (canonical_item_number, t)
    JOIN item_attributes USING (canonical_item_number)
    JOIN policy_inputs USING (canonical_item_number)
    WHERE is_first
)
SELECT canonical_item_number, origin, horizon_days,
    d * lead_days * horizon_days / greatest(lead_days, 1) AS forecast,
    round_even(safety, 2) AS safety_stock, round_even(d * lead_days + safety, 2) AS reorder_point,
    round_even(d * lead_days + safety - visible * d * lead_days, 2) AS level
FROM sized
