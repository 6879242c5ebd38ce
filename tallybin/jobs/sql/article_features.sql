-- uses: item_attributes
SELECT canonical_item_number, standard_cost AS std_cost, corrected_lead_days AS lead_days,
    annual_units AS annual,
    list_position(['smooth', 'erratic', 'lumpy', 'intermittent'], segment) - 1 AS seg_code,
    list_position(['A', 'B', 'C'], abc) - 1 AS abc_code,
    (dense_rank() OVER (ORDER BY item_class) - 1)::INT AS cls_code
FROM item_attributes
