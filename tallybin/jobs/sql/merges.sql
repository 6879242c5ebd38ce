-- Each retired number with the article that it now counts under.
-- uses: item_resolution
SELECT item_number AS retired, canonical_item_number AS survivor FROM item_resolution WHERE NOT is_survivor
