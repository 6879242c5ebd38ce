-- uses: split_rows, forward_forecasts
WITH months AS (
    SELECT period, min(origin) AS trained_on, min(t) AS first_t,
        count(DISTINCT item_number) AS items_scored,
        count(DISTINCT item_number) FILTER (
            item_number NOT IN (SELECT canonical_item_number FROM split_rows WHERE split = 'train')
        ) AS unseen_items,
        count(DISTINCT item_number) FILTER (standard_cost IS NULL OR item_class IS NULL) AS defaulted_items,
        avg(if(isfinite(s4 + s13 + s26 + s52 + nz13 + nz52 + since_nz + cv13 + trend + ly + mean_all
            + std_cost + lead_days + annual + seg_code + abc_code + cls_code), 0, 1)) AS null_feature_share
    FROM forward_forecasts
    JOIN weekly_features USING (canonical_item_number, t)
    JOIN item_master ON item_number = canonical_item_number
    GROUP BY 1
)
SELECT period, trained_on, (SELECT count(*) FROM weekly_features WHERE t + h <= first_t) AS training_rows,
    DATE '2022-12-26' + 7 * (first_t - 1) AS history_through,
    items_scored, unseen_items, defaulted_items, null_feature_share, usage_rows, negative_rows,
    peak / greatest(1, (SELECT max(units) FROM weekly_usage WHERE week_start < '2025-01-01')) AS peak_ratio
FROM months, LATERAL (
    SELECT count(*) AS usage_rows, count(*) FILTER (units < 0) AS negative_rows, max(units) AS peak
    FROM weekly_usage WHERE date_trunc('month', week_start) = period
)
