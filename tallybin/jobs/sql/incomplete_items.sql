-- uses: live_records
SELECT item_number, canonical_item_number, item_class, uom, purchase_uom,
    standard_cost IS NULL AS missing_cost,
    reorder_point IS NULL AS missing_reorder_point,
    primary_supplier_id IS NULL AS missing_supplier,
    coalesce(uom <> purchase_uom AND uom_conversion IS NULL, false) AS uom_mismatch
FROM live_records
WHERE missing_cost OR missing_reorder_point OR missing_supplier OR uom_mismatch
