-- uses: lead_time_stats, findings
WITH most_used AS (
    SELECT article, canonical_supplier FROM purchase_lines WHERE supplier_id IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY article ORDER BY count(*) DESC, canonical_supplier) = 1
), fixes (place, fix, number) AS (
    SELECT 1, 'Merged record', retired FROM merges
    UNION ALL SELECT 2, 'Lead time corrected', item_number
        FROM lead_time_stats WHERE is_stale AND recommended_days IS NOT NULL
    UNION ALL SELECT 3, 'BOM corrected', target FROM findings WHERE kind = 'BOM_CHANGE'
    UNION ALL SELECT 4, 'History restored', target FROM findings WHERE kind = 'FREE_TEXT' AND verdict = 'confirmed'
), flagged AS (
    SELECT article, string_agg(fix, '; ' ORDER BY place) AS flags
    FROM (
        SELECT DISTINCT place, fix, coalesce(survivor, number) AS article
        FROM fixes LEFT JOIN merges ON retired = number
    ) GROUP BY ALL
), chosen AS (
    SELECT canonical_item_number, coalesce(target, primary_supplier_id, canonical_supplier) AS supplier_id, flags
    FROM live_records
    LEFT JOIN decisions ON kind = 'SUPPLIER_ALIAS' AND subject = primary_supplier_id
    LEFT JOIN most_used ON most_used.article = item_number
    LEFT JOIN flagged ON flagged.article = item_number
    WHERE is_survivor
)
SELECT canonical_item_number, supplier_id, supplier_name, coalesce(flags, '') AS flags
FROM chosen LEFT JOIN supplier_master USING (supplier_id)
