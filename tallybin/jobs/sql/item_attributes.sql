-- uses: demand_patterns, abc_classes, lead_time_stats
SELECT canonical_item_number, coalesce(standard_cost, 1) AS standard_cost,
    coalesce(item_class, 'MISC') AS item_class, segment, abc,
    greatest(0, coalesce(recommended_days, master_lead_time_days))::DOUBLE AS corrected_lead_days,
    annual_units
FROM live_records
JOIN demand_patterns USING (canonical_item_number)
JOIN abc_classes USING (canonical_item_number)
LEFT JOIN lead_time_stats USING (item_number)
WHERE is_survivor
