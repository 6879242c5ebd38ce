-- uses: bill_paths
SELECT product_number, component_item, sum(qty_per) AS qty_per_unit, count(*) AS path_count,
    (max(len(visited)) - 1)::INT AS max_depth
FROM bill_paths WHERE bill = 'recorded'
GROUP BY ALL
