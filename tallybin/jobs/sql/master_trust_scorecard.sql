-- uses: item_master_upsert, balance_reliability, bom_omissions
WITH masters AS (
    SELECT *, false AS afterwards FROM item_master
    UNION ALL BY NAME SELECT *, true AS afterwards FROM item_master_upsert
), outcomes (measure, afterwards, is_good) AS (
    SELECT 'lead_matches', afterwards, abs(master_lead_time_days - round(p80_days, 6)) <= 3
    FROM masters JOIN lead_time_stats USING (item_number) WHERE recommended_days IS NOT NULL
    UNION ALL
    SELECT 'current_point', afterwards,
        abs(new_reorder_point - coalesce(reorder_point, 0)) < greatest(5, 0.30 * greatest(reorder_point, 1))
    FROM masters JOIN parameter_recommendations USING (item_number)
    UNION ALL
    SELECT 'complete_fields', afterwards,
        standard_cost IS NOT NULL AND reorder_point IS NOT NULL AND primary_supplier_id IS NOT NULL
    FROM masters SEMI JOIN live_records USING (item_number)
    UNION ALL SELECT unnest(['lead_matches', 'current_point', 'complete_fields']), NULL, NULL
), reliable AS (
    SELECT as_of, sum(if(reliability = 'reliable', stock_value, 0)) / nullif(sum(stock_value), 0) AS share
    FROM balance_reliability GROUP BY ALL
)
SELECT measure, avg(is_good::INT) FILTER (NOT afterwards) AS before_share,
    avg(is_good::INT) FILTER (afterwards) AS after_share
FROM outcomes GROUP BY ALL
UNION ALL
SELECT 'in_use', avg((NOT is_dead)::INT), avg((NOT is_dead)::INT) FILTER (verdict IS DISTINCT FROM 'DEACTIVATED')
FROM item_resolution LEFT JOIN decisions ON kind = 'DEAD_ITEM' AND subject = item_number
UNION ALL
SELECT 'bom_matches', avg((product_number NOT IN (SELECT product_number FROM bom_omissions))::INT), 1
FROM (SELECT DISTINCT product_number FROM bill_of_materials)
UNION ALL
SELECT 'reliable_value', max(share) FILTER (as_of = '2025-10-22'), max(share) FILTER (as_of = '2025-12-31')
FROM reliable
UNION ALL
SELECT 'critical_tracked', 0, avg((target IS NOT NULL)::INT)
FROM (SELECT DISTINCT item_ref FROM buyer_spreadsheet)
LEFT JOIN decisions ON kind = 'NICKNAME' AND subject = item_ref
