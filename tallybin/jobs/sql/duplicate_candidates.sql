-- uses: text_similarity, live_records
SELECT a.item_number AS item_a, b.item_number AS item_b, coalesce(a.item_class, 'MISC') AS item_class,
    similarity, a.canonical_item_number = b.canonical_item_number AS already_merged
FROM text_similarity
JOIN live_records a ON a.description = text_a
JOIN live_records b ON b.description = text_b
WHERE similarity >= 0.8 AND item_a < item_b AND coalesce(a.item_class, 'MISC') = coalesce(b.item_class, 'MISC')
