WITH RECURSIVE lines AS (
    SELECT po_id, line, supplier_id, order_date, rush OR supplier_id IS NULL AS is_single,
        row_number() OVER (PARTITION BY supplier_id, rush ORDER BY order_date, po_id, line) AS n,
        {first_po_id: po_id, first_line: line, first_date: order_date} AS itself
    FROM purchase_orders
), walked AS (
    SELECT *, 1 AS new_line, itself AS opener FROM lines WHERE n = 1 OR is_single
    UNION ALL
    SELECT l.*, if(l.order_date - w.opener.first_date <= 5 AND w.new_line < 20, w.new_line + 1, 1) AS place,
        if(place = 1, l.itself, w.opener)
    FROM walked w JOIN lines l ON l.supplier_id = w.supplier_id AND l.n = w.n + 1
    WHERE NOT w.is_single AND NOT l.is_single
)
SELECT po_id, line, supplier_id, opener.*, new_line FROM walked
