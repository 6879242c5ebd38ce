-- uses: reorder_queue
WITH RECURSIVE lines AS (
    SELECT po_id, line, canonical_item_number, outstanding AS open_qty, promised_date,
        q.available - q.level - order_qty AS surplus,
        CASE WHEN criticality = 'line' THEN 'critical' WHEN rush THEN 'rush'
            WHEN promised_date IS NULL OR promised_date <= '2026-07-07' THEN 'imminent' END AS protection,
        row_number() OVER (PARTITION BY article ORDER BY promised_date DESC NULLS LAST, po_id, line) AS turn
    FROM reorder_queue q
    JOIN reorder_schedule USING (canonical_item_number)
    JOIN policy_inputs USING (canonical_item_number)
    JOIN purchase_lines p ON article = canonical_item_number
    WHERE origin = '2026-06-29' AND p.status = 'OPEN' AND order_date >= '2026-04-01' AND received_date IS NULL
        AND outstanding > 0
), steps (canonical_item_number, turn, decision, remaining) AS (
    SELECT canonical_item_number, 0::BIGINT, '', surplus FROM lines WHERE turn = 1
    UNION ALL
    SELECT canonical_item_number, l.turn,
        coalesce(protection, if(round(open_qty, 6) > round(remaining, 6), 'needed', 'defer')) AS verdict,
        remaining - if(verdict = 'defer', open_qty, 0)
    FROM steps s JOIN lines l USING (canonical_item_number) WHERE l.turn = s.turn + 1
)
SELECT po_id, line, canonical_item_number, open_qty, decision, round(remaining, 6) AS surplus_after,
    promised_date + if(decision = 'defer', 28, 0) AS new_promised_date
FROM lines JOIN steps USING (canonical_item_number, turn)
