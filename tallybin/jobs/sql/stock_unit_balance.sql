-- uses: postings, decisions
WITH posted AS (
    SELECT item_number, coalesce(amount, uom_conversion, 1) AS factor, coalesce(change, 0) AS change,
        type = 'RECEIPT' AND p.uom <> m.uom AS in_packs
    FROM item_master m
    LEFT JOIN postings p USING (item_number)
    LEFT JOIN decisions ON kind = 'UOM_FACTOR' AND subject = item_number
)
SELECT item_number, factor, sum(change) AS book_units, count(*) FILTER (in_packs) AS pack_receipts,
    greatest(0, sum(if(in_packs, change * factor, change))) AS on_hand_units
FROM posted
GROUP BY 1, 2
