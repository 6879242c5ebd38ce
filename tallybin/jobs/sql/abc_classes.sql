-- uses: monthly_usage
WITH valued AS (
    SELECT r.canonical_item_number, coalesce(sum(true_units), 0) AS annual_units,
        annual_units * coalesce(any_value(standard_cost), 1) AS usage_value
    FROM live_records r
    LEFT JOIN monthly_usage u
        ON u.canonical_item_number = r.item_number AND month_start BETWEEN '2025-07-01' AND '2026-06-01'
    WHERE is_survivor
    GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER falling AS value_rank, count(*) OVER () AS n,
        sum(usage_value) OVER falling / nullif(sum(usage_value) OVER (), 0) AS cumulative_share
    FROM valued
    WINDOW falling AS (ORDER BY round(usage_value, 6) DESC, canonical_item_number)
)
SELECT canonical_item_number, annual_units, usage_value, value_rank, value_rank / n AS item_share,
    cumulative_share,
    CASE WHEN cumulative_share <= 0.80 THEN 'A' WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc,
    value_rank <= n // 5 AS in_top_fifth
FROM ranked
