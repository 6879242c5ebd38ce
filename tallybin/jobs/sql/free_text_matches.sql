-- uses: text_similarity, live_records, purchase_lines
WITH best AS (
    SELECT text_a, item_number, canonical_item_number, similarity
    FROM text_similarity JOIN live_records ON description = text_b
    QUALIFY row_number() OVER (PARTITION BY text_a ORDER BY similarity DESC, item_number) = 1
)
SELECT po_id, line, similarity IS NOT NULL AS accepted, best.item_number AS matched_item_number,
    canonical_item_number, similarity AS confidence
FROM purchase_lines LEFT JOIN best ON text_a = description_text
WHERE is_generic
