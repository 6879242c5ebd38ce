-- uses: findings
SELECT review_id, subject AS product_number, target AS component_item, amount AS qty_per,
    decision_date AS change_date
FROM findings
ANTI JOIN bill_of_materials b ON b.product_number = subject AND b.component_item = target
WHERE kind = 'BOM_CHANGE' AND target IS NOT NULL
