-- uses: stockout_episodes, item_costs
WITH items AS (
    SELECT p.scenario, p.item_number, avg(greatest(physical, 0)) AS stock,
        arg_max(greatest(physical, 0), position_date) AS closing, sum(demand) AS demand, sum(unmet) AS unmet,
        count(*) FILTER (is_short) AS days, count(start_date) AS episodes
    FROM daily_positions p LEFT JOIN stockout_episodes e
        ON e.scenario = p.scenario AND e.item_number = p.item_number AND start_date = position_date
    WHERE position_date BETWEEN '2026-01-01' AND '2026-06-30'
    GROUP BY 1, 2
), figures AS (
    SELECT scenario,
        unnest(['fill_rate', 'stockout_episodes', 'stockout_days', 'avg_value', 'closing_value']) AS measure,
        unnest([
            if(sum(demand) > 0, 1 - sum(unmet) / sum(demand), 1), sum(episodes), sum(days),
            sum(stock * coalesce(unit_cost, 0)), sum(closing * coalesce(unit_cost, 0))
        ]::DOUBLE[]) AS figure
    FROM items LEFT JOIN item_costs USING (item_number)
    GROUP BY scenario
)
SELECT f.scenario, f.measure, base.figure AS base_value, f.figure AS scenario_value,
    if(f.measure = 'fill_rate', 100 * (f.figure - base.figure), f.figure / nullif(base.figure, 0) - 1) AS change
FROM figures f LEFT JOIN figures base ON base.scenario = 'as_is' AND base.measure = f.measure
WHERE f.scenario <> 'as_is'
