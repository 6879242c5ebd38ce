-- uses: year_usage
SELECT category, count(*) AS item_count, median(standard_cost) AS median_cost, median(units) AS median_units,
    sum(units) AS total_units, sum(value) AS total_value,
    item_count / sum(item_count) OVER () AS item_share,
    total_units / nullif(sum(total_units) OVER (), 0) AS unit_share,
    total_value / nullif(sum(total_value) OVER (), 0) AS value_share,
    count(*) FILTER (segment = 'smooth') AS smooth_items, count(*) FILTER (segment = 'erratic') AS erratic_items,
    count(*) FILTER (segment = 'lumpy') AS lumpy_items,
    count(*) FILTER (segment = 'intermittent') AS intermittent_items
FROM year_usage
GROUP BY category
