-- uses: item_attributes, corrected_ledger, findings
WITH held AS (
    SELECT canonical_item_number, sum(if(txn_type IN ('RECEIPT', 'ADJUST'), qty, -abs(qty))) AS units
    FROM corrected_ledger WHERE txn_date <= '2026-06-30'
    GROUP BY ALL
), awaited AS (
    SELECT article AS canonical_item_number, sum(greatest(outstanding, 0)) AS units
    FROM purchase_lines p
    ANTI JOIN findings f ON f.kind = 'PO_CLOSURE' AND f.subject = p.po_id AND f.line = p.line
    WHERE status = 'OPEN' AND order_date <= '2026-06-30'
    GROUP BY ALL
)
SELECT canonical_item_number, abc, segment, standard_cost, greatest(held.units, 0) AS on_hand_units,
    coalesce(awaited.units, 0) AS on_order_units, on_hand_units * standard_cost AS on_hand_value
FROM item_attributes
LEFT JOIN held USING (canonical_item_number)
LEFT JOIN awaited USING (canonical_item_number)
