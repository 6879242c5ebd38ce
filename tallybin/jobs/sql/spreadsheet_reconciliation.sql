-- uses: stock_unit_balance
WITH notes AS (
    SELECT item_ref, try_cast(regexp_extract(on_hand_note, '[0-9]+') AS INT) AS sheet_qty
    FROM buyer_spreadsheet
    QUALIFY row_number() OVER (
        PARTITION BY item_ref ORDER BY last_updated DESC NULLS LAST, on_hand_note DESC NULLS LAST) = 1
), counted AS (
    FROM cycle_counts
    QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY count_date DESC, count_id DESC) = 1
)
SELECT item_ref, target AS item_number, sheet_qty, on_hand_units AS erp_qty, counted_qty,
    CASE WHEN sheet_qty IS NULL OR erp_qty IS NULL THEN 'unmatched'
        WHEN sheet_qty = erp_qty THEN 'agree'
        WHEN counted_qty IS NULL THEN 'uncounted'
        WHEN abs(sheet_qty - counted_qty) < abs(erp_qty - counted_qty) THEN 'spreadsheet'
        ELSE 'erp' END AS outcome,
    CASE outcome WHEN 'spreadsheet' THEN 'correct erp' WHEN 'erp' THEN 'update sheet' ELSE 'none' END
        AS next_step
FROM notes
LEFT JOIN decisions ON kind = 'NICKNAME' AND subject = item_ref
LEFT JOIN stock_unit_balance s ON s.item_number = target
LEFT JOIN counted ON counted.item_number = target
