-- uses: reorder_schedule
WITH points AS (
    SELECT 'raw' AS variant, canonical_item_number, origin, reorder_point FROM reorder_points
    UNION ALL SELECT 'applied', canonical_item_number, origin, reorder_point FROM reorder_schedule
    UNION ALL SELECT unnest(['raw', 'applied']), NULL, NULL, NULL
), moves AS (
    SELECT variant, lag(reorder_point) OVER (PARTITION BY variant, canonical_item_number ORDER BY origin) AS was,
        abs(reorder_point - was) AS move
    FROM points
)
SELECT variant, count(was) AS pair_count, avg((move > 1e-9)::INT) AS changed_share,
    avg((was > 0 AND round(move / was, 9) > 0.20)::INT) AS large_move_share
FROM moves
GROUP BY ALL
