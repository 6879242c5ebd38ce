-- uses: demand_patterns
WITH picked AS (
    SELECT segment, canonical_item_number
    FROM demand_patterns JOIN monthly_usage USING (canonical_item_number)
    WHERE clean_units IS NOT NULL AND year(month_start) BETWEEN 2023 AND 2025
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY segment ORDER BY round(sum(clean_units), 6), canonical_item_number) - 1
        = 3 * count(*) OVER (PARTITION BY segment) // 5
), grid AS (
    SELECT *, (DATE '2023-01-01' + to_months(unnest(range(36))::INT))::DATE AS month_start FROM picked
)
SELECT segment, month_start, canonical_item_number, coalesce(clean_units, 0) AS units
FROM grid LEFT JOIN monthly_usage USING (canonical_item_number, month_start)
