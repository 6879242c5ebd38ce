-- uses: item_resolution
SELECT m.*, canonical_item_number, is_survivor
FROM item_master m JOIN item_resolution USING (item_number)
WHERE NOT is_dead
