-- uses: lead_time_stats, parameter_recommendations
WITH prices AS (
    SELECT item_number, last(unit_price ORDER BY order_date, po_id, line) AS price
    FROM purchase_orders GROUP BY ALL
), suppliers AS (
    SELECT item_number, supplier_id FROM purchase_orders WHERE supplier_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY count(*) DESC, supplier_id) = 1
), evidence AS (
    SELECT item_number, recommended_days, new_reorder_point, new_safety_stock, amount, price, supplier_id
    FROM live_records
    LEFT JOIN lead_time_stats USING (item_number)
    LEFT JOIN parameter_recommendations USING (item_number)
    LEFT JOIN prices USING (item_number)
    LEFT JOIN suppliers USING (item_number)
    LEFT JOIN decisions ON kind = 'UOM_FACTOR' AND subject = item_number
), merged AS (
    SELECT item_number, if(verdict = 'DEACTIVATED', 'INACTIVE', status) AS status,
        coalesce(recommended_days, master_lead_time_days) AS master_lead_time_days,
        coalesce(new_reorder_point, reorder_point) AS reorder_point,
        coalesce(new_safety_stock, safety_stock) AS safety_stock,
        coalesce(uom_conversion, evidence.amount) AS uom_conversion,
        coalesce(standard_cost, price) AS standard_cost,
        coalesce(primary_supplier_id, supplier_id) AS primary_supplier_id
    FROM item_master
    LEFT JOIN evidence USING (item_number)
    LEFT JOIN decisions ON kind = 'DEAD_ITEM' AND subject = item_number
), changed AS (
    FROM merged
    EXCEPT SELECT item_number, status, master_lead_time_days, reorder_point, safety_stock, uom_conversion,
        standard_cost, primary_supplier_id
    FROM item_master
)
SELECT *, item_number IN (SELECT item_number FROM changed) AS was_changed FROM merged
