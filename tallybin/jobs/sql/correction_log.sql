WITH standing AS (
    SELECT *, CASE correction
        WHEN 're-pointed to correct item' THEN 'wrong_item'
        WHEN 'quantity corrected' THEN 'quantity'
        WHEN 'duplicate posting reversed' THEN 'duplicate' END AS kind
    FROM posting_corrections
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, correction ORDER BY corrected_date DESC, detail DESC NULLS LAST) = 1
), parsed AS (
    SELECT txn_id, kind,
        CASE WHEN kind <> 'duplicate' THEN nullif(trim(split_part(detail, '->', 1), ' '), '') END
            AS corrected_from,
        CASE WHEN kind <> 'duplicate' THEN nullif(trim(split_part(detail, '->', 2), ' '), '') END
            AS corrected_to,
        corrected_date
    FROM standing WHERE kind IS NOT NULL
)
SELECT *, txn_id IN (SELECT txn_id FROM inventory_transactions) AND CASE kind
    WHEN 'wrong_item' THEN corrected_to IS NOT NULL
    WHEN 'quantity' THEN regexp_full_match(coalesce(corrected_from, ''), '[0-9]+(\.[0-9]+)?')
        AND regexp_full_match(coalesce(corrected_to, ''), '[0-9]+(\.[0-9]+)?')
    ELSE true END AS is_valid
FROM parsed
