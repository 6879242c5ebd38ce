-- uses: expedite_costs, redundant_purchases, adjustment_value, working_capital_gap
WITH stock AS (
    SELECT item_number, sum(change) AS balance, sum(used) FILTER (txn_date >= '2024-10-22') / 365 AS daily
    FROM postings WHERE txn_date <= '2025-10-21' GROUP BY ALL
), counted AS (
    SELECT (counted_qty - system_qty) * unit_cost AS value
    FROM cycle_counts JOIN item_costs USING (item_number) WHERE program = 'CYCLE'
), figures AS (
    SELECT (
        SELECT coalesce(sum(freight + premium), 0) FROM expedite_costs
        WHERE cause IN ('phantom_on_order', 'stale_lead_time', 'unrecorded_consumption')
    ) AS traced_expedites,
    (SELECT coalesce(sum(line_value), 0) FROM redundant_purchases) AS duplicate_purchases,
    (SELECT greatest(0, sum(written_down - written_up)) FROM adjustment_value WHERE cause = 'unrecorded')
        AS unrecorded_loss,
    (
        SELECT coalesce(sum(
            greatest(0, coalesce(balance, 0) - new_reorder_point - 75 * coalesce(daily, 0)) * unit_cost), 0)
        FROM parameter_recommendations JOIN item_costs USING (item_number) LEFT JOIN stock USING (item_number)
    ) AS excess_stock
)
SELECT traced_expedites, duplicate_purchases, unrecorded_loss,
    traced_expedites + duplicate_purchases + unrecorded_loss AS measured_total,
    excess_stock, 0.22 * excess_stock AS carrying_cost, 700 * 38::DOUBLE AS labor_cost,
    carrying_cost + labor_cost AS estimated_total,
    (SELECT net FROM working_capital_gap WHERE cause = 'all') AS working_capital_net,
    (SELECT coalesce(-sum(value), 0) FROM counted WHERE value < 0) AS count_write_down,
    (SELECT coalesce(sum(value), 0) FROM counted WHERE value > 0) AS count_write_up
FROM figures
