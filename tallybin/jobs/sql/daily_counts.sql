-- The last count of each item and day, with how far it was off.
SELECT item_number, count_date,
    if(system_qty <= 0 AND counted_qty > 0, 1, abs(counted_qty - system_qty) / greatest(system_qty, 1))
        AS count_variance
FROM cycle_counts
QUALIFY row_number() OVER (PARTITION BY item_number, count_date ORDER BY count_id DESC) = 1
