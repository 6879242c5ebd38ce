-- uses: merges, decisions
SELECT p.*,
    coalesce(survivor, item_number) AS article,
    coalesce(d.target, supplier_id) AS canonical_supplier,
    received_date - order_date AS lead_days,
    item_number IN ('NONSTOCK', 'MISC', 'SHOPSUPPLY') AS is_generic,
    qty_ordered - coalesce(qty_received, 0) AS outstanding
FROM purchase_orders p
LEFT JOIN merges ON retired = item_number
LEFT JOIN decisions d ON d.kind = 'SUPPLIER_ALIAS' AND d.subject = supplier_id
