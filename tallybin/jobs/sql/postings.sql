-- The ledger as posted, with what each row means.
SELECT *,
    CASE WHEN type IN ('ISSUE', 'BACKFLUSH') THEN abs(qty) END AS used,
    CASE WHEN type IN ('RECEIPT', 'RETURN', 'ADJUST') THEN qty
        WHEN type IN ('ISSUE', 'BACKFLUSH', 'SCRAP') THEN -abs(qty) ELSE 0 END AS change,
    type IN ('ISSUE', 'BACKFLUSH', 'RECEIPT') AS is_movement,
    type = 'ADJUST' AND qty < 0 AND coalesce(reason_code NOT IN ('COUNT', 'CYCLE'), true) AS is_write_off,
    coalesce(reason_code IN ('ADJ', 'VAR', 'MISC'), true) AS is_vague,
    coalesce(reason_code IN ('ADJ', 'VAR', 'MISC', 'COUNT'), true) AS is_catch_all
FROM inventory_transactions
