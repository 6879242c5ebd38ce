-- uses: item_cost_causes
WITH valued AS (
    SELECT cause AS found, qty, is_vague, abs(qty) * unit_cost AS value
    FROM postings JOIN item_cost_causes USING (item_number) SEMI JOIN live_records USING (item_number)
    WHERE type = 'ADJUST' AND year(txn_date) = 2025
)
SELECT coalesce(found, 'all') AS cause, count(*) AS postings,
    coalesce(sum(value) FILTER (qty < 0), 0) AS written_down,
    coalesce(sum(value) FILTER (qty > 0), 0) AS written_up,
    count(*) FILTER (is_vague) AS vague_postings, coalesce(sum(value) FILTER (is_vague), 0) AS vague_value
FROM valued
GROUP BY ROLLUP (found)
