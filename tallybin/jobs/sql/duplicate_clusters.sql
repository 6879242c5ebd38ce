-- uses: duplicate_candidates, findings, record_totals
WITH RECURSIVE accepted AS (
    FROM duplicate_candidates ANTI JOIN findings
        ON kind = 'DUPLICATE' AND verdict = 'REJECT' AND list_sort([subject, target]) = [item_a, item_b]
), links AS (
    SELECT item_a AS item, item_b AS other FROM accepted UNION SELECT item_b, item_a FROM accepted
), reach AS (
    FROM links UNION SELECT reach.item, links.other FROM reach JOIN links ON links.item = reach.other
)
SELECT item AS item_number, first(other ORDER BY coalesce(used, 0) DESC, other) AS survivor_item_number,
    count(*) AS cluster_size, if(item = survivor_item_number, 'KEEP', 'MERGE') AS proposal
FROM reach LEFT JOIN record_totals r ON r.item_number = other
GROUP BY item
