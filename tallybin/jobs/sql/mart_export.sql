-- uses: weekly_usage, item_attributes
WITH exported (dataset, item, units) AS (
    SELECT 'consumption_' || unnest(['raw', 'merged', 'clean', 'true']), canonical_item_number,
        unnest([raw_units, merged_units, clean_units, true_units]) FROM monthly_usage
    UNION ALL SELECT 'consumption_weekly', canonical_item_number, units FROM weekly_usage
    UNION ALL SELECT 'consumption_' || unnest(['raw', 'merged', 'clean', 'true', 'weekly']), NULL, 0
    UNION ALL SELECT 'item_attributes', canonical_item_number, NULL FROM item_attributes
    UNION ALL SELECT 'item_crosswalk', canonical_item_number, NULL FROM live_records
    UNION ALL SELECT unnest(['item_attributes', 'item_crosswalk']), NULL, NULL
)
SELECT dataset, count(item) AS row_count, count(DISTINCT item) AS item_count, sum(units) AS total_units,
    total_units / (SELECT nullif(sum(true_units), 0) FROM monthly_usage) AS share_of_true
FROM exported WHERE units IS NOT NULL OR dataset LIKE 'item%'
GROUP BY dataset
