-- uses: item_cost_causes
WITH items AS (
    SELECT item_number, avg(greatest(physical, 0)) FILTER (scenario = 'as_is') AS held,
        coalesce(avg(greatest(physical, 0)) FILTER (scenario = 'corrected'), 0) AS needed
    FROM daily_positions WHERE year(position_date) = 2025
    GROUP BY ALL
), gaps AS (
    SELECT coalesce(cause, 'none') AS found, (held - needed) * coalesce(unit_cost, 0) AS gap
    FROM items LEFT JOIN item_cost_causes USING (item_number) WHERE held IS NOT NULL
)
SELECT coalesce(found, 'all') AS cause, count(*) AS item_count, coalesce(sum(greatest(gap, 0)), 0) AS excess,
    coalesce(sum(greatest(-gap, 0)), 0) AS shortfall, excess - shortfall AS net
FROM gaps
GROUP BY ROLLUP (found)
