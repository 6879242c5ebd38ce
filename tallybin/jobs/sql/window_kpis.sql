-- uses: stockout_episodes, policy_inputs, item_costs, priced_lines
WITH windows(window_name, first_day, last_day) AS (
    VALUES ('1H25', DATE '2025-01-01', DATE '2025-06-30'), ('2H25', '2025-07-01', '2025-12-31'),
        ('1H26', '2026-01-01', '2026-06-30'), ('1H26_months_1_3', '2026-01-01', '2026-03-31'),
        ('1H26_months_4_6', '2026-04-01', '2026-06-30')
), days AS (
    SELECT window_name, p.*, start_date,
        count(DISTINCT position_date) OVER (PARTITION BY window_name, p.scenario) AS days
    FROM daily_positions p JOIN windows ON position_date BETWEEN first_day AND last_day
    LEFT JOIN stockout_episodes e
        ON e.scenario = p.scenario AND e.item_number = p.item_number AND start_date = position_date
), items AS (
    SELECT window_name, scenario, item_number, avg(greatest(physical, 0)) AS stock,
        arg_max(greatest(physical, 0), position_date) AS closing, sum(demand) AS wanted, sum(unmet) AS missed,
        wanted / any_value(days) AS daily, count(*) FILTER (is_short) AS short_days, count(start_date) AS starts
    FROM days
    GROUP BY 1, 2, 3
), valued AS (
    SELECT items.*, coalesce(unit_cost, 0) AS cost, coalesce(safety_stock, 0) AS safety,
        daily > 0 AND round(stock - 360 * daily, 9) > 0 AS is_excess,
        unnest(['all', 'abc', 'criticality']) AS dimension,
        unnest(['all', coalesce(abc, 'C'), coalesce(criticality, 'standard')]) AS group_name
    FROM items LEFT JOIN item_costs USING (item_number) LEFT JOIN item_master USING (item_number)
    LEFT JOIN merges ON retired = items.item_number
    LEFT JOIN abc_classes ON canonical_item_number = coalesce(survivor, items.item_number)
    LEFT JOIN policy_inputs USING (canonical_item_number)
), report AS (
    SELECT window_name, scenario, dimension, group_name,
        if(sum(wanted) > 0, 1 - sum(missed) / sum(wanted), 1) AS fill_rate, sum(short_days)::BIGINT AS stockout_days,
        count(*) FILTER (short_days > 0) AS items_short, sum(starts)::BIGINT AS episodes,
        sum(stock * cost) AS avg_value, sum(closing * cost) AS closing_value,
        CASE WHEN sum(daily * cost) > 0 THEN avg_value / sum(daily * cost) END AS days_of_supply,
        sum(safety * cost) AS safety_value, greatest(0, avg_value - safety_value) AS cycle_value,
        count(*) FILTER (is_excess) AS excess_items, sum(if(is_excess, stock * cost, 0)) AS excess_value,
        sum(wanted * cost) AS consumption_value
    FROM valued
    GROUP BY 1, 2, 3, 4
), bought AS (
    SELECT window_name, 'as_is' AS scenario, 'all' AS dimension, count(order_date) AS order_lines,
        coalesce(sum(qty_ordered * unit_price), 0) AS purchases, count(*) FILTER (rush) AS rush_lines,
        sum(if(rush, freight, 0)) + coalesce(sum(premium), 0) AS rush_spend
    FROM windows LEFT JOIN priced_lines ON order_date BETWEEN first_day AND last_day
    GROUP BY 1
), due AS (
    SELECT window_name, 'as_is' AS scenario, 'all' AS dimension, count(due_date) AS jobs,
        count(*) FILTER (delay_days > 0) AS held_jobs, sum(greatest(delay_days, 0))::BIGINT AS held_days,
        coalesce(median(delay_days) FILTER (delay_days > 0), 0) AS held_days_median
    FROM windows LEFT JOIN production_orders ON due_date BETWEEN first_day AND last_day
    GROUP BY 1
)
FROM report
LEFT JOIN bought USING (window_name, scenario, dimension)
LEFT JOIN due USING (window_name, scenario, dimension)
