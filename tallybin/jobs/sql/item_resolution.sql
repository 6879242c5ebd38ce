-- uses: decisions
SELECT item_number,
    CASE WHEN dead.subject IS NULL AND dup.verdict = 'MERGE' AND dup.target IS NOT NULL
        THEN dup.target ELSE item_number END AS canonical_item_number,
    canonical_item_number = item_number AS is_survivor,
    dead.subject IS NOT NULL AS is_dead,
    item_class
FROM item_master
LEFT JOIN decisions dead ON dead.kind = 'DEAD_ITEM' AND dead.subject = item_number
LEFT JOIN decisions dup ON dup.kind = 'DUPLICATE' AND dup.subject = item_number
