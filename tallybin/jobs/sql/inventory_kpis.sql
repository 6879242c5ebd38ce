-- uses: position_causes, item_costs
WITH items AS (
    SELECT scenario, period, item_number, avg(greatest(physical, 0)) AS stock,
        arg_max(greatest(physical, 0), position_date) AS closing, sum(demand) / any_value(days) AS daily
    FROM (SELECT *, count(DISTINCT position_date) OVER (PARTITION BY scenario, period) AS days FROM position_causes)
    GROUP BY ALL
), valued AS (
    SELECT items.*, coalesce(unit_cost, 0) AS cost, coalesce(safety_stock, 0) AS safety,
        daily > 0 AND round(stock - 360 * daily, 9) > 0 AS is_excess
    FROM items LEFT JOIN item_costs USING (item_number) LEFT JOIN item_master USING (item_number)
)
SELECT scenario, period, sum(stock * cost) AS avg_value, sum(closing * cost) AS closing_value,
    CASE WHEN sum(daily * cost) > 0 THEN avg_value / sum(daily * cost) END AS days_of_supply,
    sum(safety * cost) AS safety_value, greatest(0, avg_value - safety_value) AS cycle_value,
    count(*) FILTER (is_excess) AS excess_items, sum(if(is_excess, stock * cost, 0)) AS excess_value
FROM valued
GROUP BY 1, 2
