-- uses: purchase_lines
SELECT *, median(unit_price) FILTER (NOT rush) OVER (PARTITION BY item_number) AS usual_price,
    if(rush, qty_ordered * greatest(0, unit_price - usual_price), 0) AS premium
FROM purchase_lines
