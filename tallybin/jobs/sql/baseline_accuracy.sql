-- uses: baseline_backtest
WITH grouped AS (
    SELECT *, unnest(['all', 'segment', 'abc']) AS dimension, unnest(['all', segment, abc]) AS group_name
    FROM baseline_backtest LEFT JOIN item_attributes USING (canonical_item_number)
), forecasts AS (
    SELECT *, unnest(['naive', 'snaive', 'ma3', 'ma6', 'ses', 'croston']) AS method,
        unnest([naive, snaive, ma3, ma6, ses, croston]) - actual AS error, unnest(range(6)) AS preference
    FROM grouped WHERE group_name IS NOT NULL
)
SELECT dimension, group_name, method, count(*) AS row_count,
    count(DISTINCT canonical_item_number) AS item_count,
    sum(abs(error)) / nullif(sum(actual), 0) AS wape, sum(error) / nullif(sum(actual), 0) AS bias,
    sum(abs(error)) / nullif(sum(abs(naive - actual)), 0) AS mase,
    row_number() OVER (PARTITION BY dimension, group_name ORDER BY round(sum(abs(error)), 6), preference) = 1
        AS is_best
FROM forecasts
GROUP BY dimension, group_name, method, preference
