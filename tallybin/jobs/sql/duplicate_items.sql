-- uses: live_records, record_totals
SELECT item_number, canonical_item_number,
    count(*) OVER (PARTITION BY canonical_item_number) AS cluster_size,
    is_survivor, coalesce(used, 0) AS units_used
FROM live_records LEFT JOIN record_totals USING (item_number)
QUALIFY cluster_size > 1
