-- Each live record's faults, count and stock value at the three dates.
-- uses: daily_balances, daily_counts, incomplete_items, item_costs, abc_classes
WITH dated AS (
    SELECT item_number, canonical_item_number,
        unnest([DATE '2025-10-22', DATE '2025-12-31', DATE '2026-06-30']) AS as_of
    FROM live_records
), known AS (
    SELECT d.*, as_of > '2025-10-22' AS afterwards, count_date, count_variance,
        sum(balance) OVER (PARTITION BY as_of, if(afterwards, canonical_item_number, d.item_number)) AS stock
    FROM dated d
    ASOF LEFT JOIN daily_balances b ON b.item_number = d.item_number AND as_of >= txn_date
    ASOF LEFT JOIN daily_counts c ON c.item_number = d.item_number AND as_of >= count_date
), named AS (
    SELECT unnest([subject, target]) AS number, verdict FROM findings WHERE kind = 'DUPLICATE'
)
SELECT item_number, as_of, greatest(stock, 0) * unit_cost AS stock_value, coalesce(abc, 'C') AS abc,
    coalesce(as_of - count_date <= 90, false) AS is_recent,
    CASE
        WHEN EXISTS (FROM named WHERE number = item_number)
            AND NOT (afterwards AND EXISTS (FROM named WHERE number = item_number AND verdict = 'MERGE'))
            THEN 'unreliable'
        WHEN item_number IN (SELECT item_number FROM incomplete_items WHERE uom_mismatch)
            AND NOT (afterwards AND EXISTS (
                FROM findings WHERE kind = 'UOM_FACTOR' AND subject = item_number AND decision_date <= as_of))
            THEN 'unreliable'
        WHEN (
            SELECT count(*) FROM postings p WHERE p.item_number = known.item_number AND is_write_off
                AND txn_date BETWEEN if(afterwards, DATE '2025-12-31', as_of - 365) AND as_of
        ) >= 3 THEN 'unreliable'
        WHEN is_recent AND count_variance < 0.05 THEN 'reliable'
        ELSE 'uncertain' END AS reliability
FROM known JOIN item_costs USING (item_number) LEFT JOIN abc_classes USING (canonical_item_number)
WHERE NOT afterwards OR item_number = canonical_item_number
