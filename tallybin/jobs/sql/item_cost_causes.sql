-- uses: item_costs, duplicate_items, incomplete_items, parameter_recommendations, lead_time_stats
SELECT *, CASE
    WHEN item_number IN (SELECT item_number FROM duplicate_items) THEN 'duplicate_record'
    WHEN item_number IN (SELECT item_number FROM incomplete_items WHERE uom_mismatch) THEN 'uom'
    WHEN item_number IN (SELECT subject FROM findings WHERE kind = 'UNRECORDED') THEN 'unrecorded'
    WHEN item_number IN (SELECT item_number FROM parameter_recommendations WHERE is_stale) THEN 'stale_point'
    WHEN item_number IN (SELECT item_number FROM lead_time_stats WHERE is_stale) THEN 'stale_lead'
    WHEN item_number IN (SELECT item_number FROM posting_errors WHERE kind = 'quantity') THEN 'quantity'
    WHEN item_number IN (
        SELECT unnest([item_number, correct_item_number]) FROM posting_errors WHERE kind = 'wrong_item'
    ) THEN 'wrong_item'
    WHEN item_number IN (SELECT item_number FROM posting_errors WHERE kind = 'duplicate')
        THEN 'duplicate_posting'
    ELSE 'none' END AS cause
FROM item_costs
