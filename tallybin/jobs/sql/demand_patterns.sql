-- uses: monthly_usage
WITH measured AS (
    SELECT r.canonical_item_number, count(true_units)::INT AS nonzero_months,
        (SELECT count(DISTINCT month_start) FROM monthly_usage WHERE true_units IS NOT NULL)
            / nullif(count(true_units), 0) AS adi,
        var_pop(true_units) / avg(true_units) ^ 2 AS cv2
    FROM live_records r
    LEFT JOIN monthly_usage u ON u.canonical_item_number = r.item_number AND true_units > 0
    WHERE is_survivor
    GROUP BY 1
)
SELECT *, CASE
    WHEN nonzero_months < 2 THEN 'intermittent'
    WHEN round(adi, 9) < 1.32 THEN if(round(cv2, 9) < 0.49, 'smooth', 'erratic')
    ELSE if(round(cv2, 9) < 0.49, 'intermittent', 'lumpy') END AS segment
FROM measured
