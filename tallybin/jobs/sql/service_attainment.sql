-- uses: service_kpis, reorder_schedule
WITH cover AS (
    SELECT criticality, count(*) AS scored,
        avg((round(actual, 3) <= round(s.forecast + safety_stock, 3))::INT) AS covered_share
    FROM forward_forecasts
    JOIN reorder_schedule s USING (canonical_item_number, origin)
    JOIN policy_inputs USING (canonical_item_number)
    WHERE actual IS NOT NULL
    GROUP BY ALL
), fill AS (
    SELECT group_name AS criticality, count(*) FILTER (fill_gap > 0) AS months_below,
        max(fill_gap) AS worst_gap, first(period ORDER BY fill_gap DESC, period) AS worst_period
    FROM service_kpis
    WHERE scenario = 'as_is' AND dimension = 'criticality' AND period BETWEEN '2026-01-01' AND '2026-06-01'
    GROUP BY ALL
)
SELECT criticality, coalesce(scored, 0) AS scored, covered_share,
    coalesce(months_below, 0)::INT AS months_below, worst_gap, worst_period
FROM (SELECT unnest(['line', 'service', 'standard']) AS criticality)
LEFT JOIN cover USING (criticality)
LEFT JOIN fill USING (criticality)
