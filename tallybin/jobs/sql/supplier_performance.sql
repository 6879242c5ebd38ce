-- uses: purchase_lines
SELECT canonical_supplier AS supplier_id, supplier_name, supplier_type, count(*) AS received_lines,
    quantile_cont(lead_days, 0.5) AS median_lead_days, quantile_cont(lead_days, 0.9) AS p90_lead_days,
    count(*) FILTER (received_date <= promised_date) / count(*) AS on_time_share,
    avg(rush::INT) AS rush_share, sum(coalesce(qty_received, 0) * unit_price) AS spend
FROM purchase_lines p LEFT JOIN supplier_master s ON s.supplier_id = canonical_supplier
WHERE received_date IS NOT NULL AND p.supplier_id IS NOT NULL
GROUP BY 1, 2, 3
