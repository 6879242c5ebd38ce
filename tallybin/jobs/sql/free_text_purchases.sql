-- uses: purchase_lines, findings
SELECT po_id, p.line, item_number AS generic_code, description_text, order_date, qty_ordered, unit_price,
    target AS probable_item_number, amount AS confidence, verdict AS confirmation
FROM purchase_lines p
LEFT JOIN findings f ON kind = 'FREE_TEXT' AND subject = po_id AND f.line = p.line
WHERE is_generic
