-- uses: stockout_episodes, policy_inputs
WITH days AS (
    SELECT p.*, start_date, unnest(['all', 'abc', 'criticality']) AS dimension,
        unnest(['all', coalesce(abc, 'C'), coalesce(criticality, 'standard')]) AS group_name
    FROM position_causes p
    LEFT JOIN stockout_episodes e
        ON e.scenario = p.scenario AND e.item_number = p.item_number AND start_date = position_date
    LEFT JOIN merges ON retired = p.item_number
    LEFT JOIN abc_classes ON canonical_item_number = coalesce(survivor, p.item_number)
    LEFT JOIN policy_inputs USING (canonical_item_number)
)
SELECT scenario, period, dimension, group_name, sum(demand) AS demand_units, sum(unmet) AS unmet_units,
    if(demand_units > 0, 1 - unmet_units / demand_units, 1) AS fill_rate,
    CASE WHEN dimension = 'criticality' THEN round(if(group_name = 'line', 0.99, 0.985) - fill_rate, 9) END
        AS fill_gap,
    count(*) FILTER (is_short) AS stockout_days, count(DISTINCT item_number) FILTER (is_short) AS items_short,
    count(start_date) AS episodes
FROM days
GROUP BY 1, 2, 3, 4
