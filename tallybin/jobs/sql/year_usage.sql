-- Each article's category, and its clean usage in the report year.
-- uses: item_attributes
SELECT a.*, coalesce(used, 0) AS units, units * standard_cost AS value,
    CASE WHEN split_part(canonical_item_number, '-', 1) IN ('MEC', 'ELE', 'RM', 'FAS', 'HDW', 'FIT', 'CON', 'SVC')
        THEN split_part(canonical_item_number, '-', 1) ELSE 'OTHER' END AS category
FROM item_attributes a LEFT JOIN (
    SELECT canonical_item_number, sum(clean_units) AS used
    FROM monthly_usage WHERE year(month_start) = 2025 GROUP BY ALL
) USING (canonical_item_number)
