-- uses: lead_time_stats, bom_omissions, free_text_purchases, abc_classes
WITH shares (metric, low, high, share) AS (
    SELECT 'dead_items', 35, 45, avg(is_dead::INT) FROM item_resolution
    UNION ALL SELECT 'dead_with_point', 25, 35, avg((reorder_point IS NOT NULL)::INT)
        FROM item_master ANTI JOIN live_records USING (item_number)
    UNION ALL SELECT 'lead_gap_over_7', 20, 30, avg((abs(gap_days) > 7)::INT)
        FROM lead_time_stats SEMI JOIN live_records USING (item_number)
    UNION ALL SELECT 'duplicated_articles', 5, 8, avg((records > 1)::INT)
        FROM (SELECT count(*) AS records FROM live_records GROUP BY canonical_item_number)
    UNION ALL SELECT 'products_with_omission', 4, 12,
        avg((product_number IN (SELECT product_number FROM bom_omissions))::INT)
        FROM (SELECT DISTINCT product_number FROM bill_of_materials)
    UNION ALL SELECT 'free_text_stocked', 50, 60, avg((probable_item_number IS NOT NULL)::INT)
        FROM free_text_purchases WHERE confirmation IS NOT NULL
    UNION ALL SELECT 'usage_top_fifth', 70, 80,
        sum(if(in_top_fifth, usage_value, 0)) / nullif(sum(usage_value), 0) FROM abc_classes
)
SELECT metric, 100 * share AS percent_value, low::DOUBLE AS low, high::DOUBLE AS high,
    if(round(percent_value, 9) BETWEEN low AND high, 'PASS', 'FAIL') AS status
FROM shares
