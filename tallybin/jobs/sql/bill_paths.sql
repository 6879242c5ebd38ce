-- Every path to a purchased component, in the recorded bill and in the bill with its omissions added.
-- uses: bom_omissions, merges
WITH RECURSIVE edges AS (
    SELECT unnest(['recorded', 'full']) AS bill, product_number, component_item, qty_per FROM bill_of_materials
    UNION ALL SELECT 'full', product_number, component_item, qty_per FROM bom_omissions WHERE qty_per IS NOT NULL
), paths AS (
    SELECT *, [product_number, component_item] AS visited FROM edges WHERE product_number <> component_item
    UNION ALL
    SELECT p.bill, p.product_number, e.component_item, p.qty_per * e.qty_per, visited || [e.component_item]
    FROM paths p JOIN edges e ON e.bill = p.bill AND e.product_number = p.component_item
    WHERE NOT list_contains(visited, e.component_item)
)
SELECT p.*, coalesce(survivor, component_item) AS canonical_item_number
FROM paths p
LEFT JOIN merges ON retired = component_item
ANTI JOIN edges e ON e.bill = p.bill AND e.product_number = p.component_item
