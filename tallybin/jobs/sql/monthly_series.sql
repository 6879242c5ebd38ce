-- Zero-filled monthly series as lists: clean usage per article, and posted usage of duplicated articles,
-- both per record and joint.
-- uses: monthly_usage, duplicate_items
WITH points (series, canonical_item_number, member, day, units) AS (
    SELECT 'clean', canonical_item_number, '', month_start, clean_units
        FROM monthly_usage WHERE clean_units IS NOT NULL
    UNION ALL SELECT 'record', canonical_item_number, item_number, txn_date, used
        FROM duplicate_items LEFT JOIN postings USING (item_number)
    UNION ALL SELECT 'joint', canonical_item_number, '', txn_date, used
        FROM duplicate_items LEFT JOIN postings USING (item_number)
), months AS (
    SELECT series, canonical_item_number, member, date_diff('month', DATE '2023-01-01', day) AS t,
        sum(units) AS units
    FROM points GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(42)) AS t FROM (SELECT DISTINCT series, canonical_item_number, member FROM points)
)
SELECT series, canonical_item_number, member, list(coalesce(units, 0) ORDER BY t) AS y
FROM grid LEFT JOIN months USING (series, canonical_item_number, member, t)
GROUP BY ALL
