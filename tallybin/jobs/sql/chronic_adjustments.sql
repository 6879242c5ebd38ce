-- uses: postings, findings, item_costs, merges
WITH chronic AS (
    SELECT item_number, count(*) AS write_off_count, sum(qty) AS net_qty
    FROM postings WHERE is_write_off AND txn_date >= '2024-12-31'
    GROUP BY ALL HAVING count(*) >= 3
), billed AS (
    SELECT coalesce(survivor, component_item) FROM bill_of_materials LEFT JOIN merges ON retired = component_item
)
SELECT chronic.*, abs(net_qty) / 12 AS implied_monthly,
    CASE WHEN item_number IN (SELECT subject FROM findings WHERE kind = 'UNRECORDED') THEN 'BOM omission' END
        AS root_cause,
    abs(net_qty) * unit_cost AS written_off_value,
    coalesce(survivor, item_number) NOT IN (FROM billed) AS on_no_bill
FROM chronic LEFT JOIN item_costs USING (item_number) LEFT JOIN merges ON retired = item_number
