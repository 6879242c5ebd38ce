-- uses: split_rows, forward_forecasts
WITH wide AS (
    SELECT NULL::DATE AS period, * EXCLUDE (split) FROM split_rows WHERE split = 'train'
    UNION ALL BY NAME SELECT forecast FROM weekly_forecasts WHERE phase = 'test'
    UNION ALL BY NAME SELECT period, w.* REPLACE (actual AS target), forecast
        FROM forward_forecasts JOIN weekly_features w USING (canonical_item_number, t)
), cells AS (
    UNPIVOT (
        SELECT period,
            COLUMNS(* EXCLUDE (period, canonical_item_number, week_start, t, week_no, month_no))::DOUBLE
        FROM wide
    ) ON COLUMNS(* EXCLUDE (period)) INTO NAME variable VALUE amount
), samples AS (
    SELECT period, variable,
        list(if(suffix(variable, '_code'), amount, ln(1 + greatest(round(amount, 6), 0)))) AS xs
    FROM cells GROUP BY ALL
), wanted AS (
    SELECT period, unnest([
        'h', 's4', 's13', 's26', 's52', 'nz13', 'nz52', 'since_nz', 'cv13', 'trend', 'ly', 'mean_all',
        'std_cost', 'lead_days', 'annual', 'seg_code', 'abc_code', 'cls_code', 'target', 'forecast'
    ]) AS variable
    FROM (SELECT DISTINCT period FROM forward_forecasts)
), pairs AS (
    SELECT live.period, variable, list_sort(base.xs) AS earlier, live.xs AS later, len(base.xs) - 1 AS last,
        list_min(base.xs || live.xs) AS low, list_max(base.xs || live.xs) + 1e-9 AS high
    FROM samples live JOIN samples base USING (variable)
    WHERE live.period IS NOT NULL AND base.period IS NULL
), quantiles AS (
    SELECT *, list_sort(list_distinct(list_transform(range(21), lambda i: earlier[i * last // 20 + 1]
        + (earlier[(i * last + 19) // 20 + 1] - earlier[i * last // 20 + 1]) * (i * last % 20 / 20)))) AS cuts
    FROM pairs
), edged AS (
    SELECT *, CASE
        WHEN suffix(variable, '_code') THEN list_sort(list_distinct(earlier || later)) || [high]
        WHEN len(cuts) >= 3 THEN cuts
        ELSE list_transform(range(21), lambda i: low + i * ((high - low) / 20)) END AS edges
    FROM quantiles
), bins AS (
    SELECT period, variable, earlier, later, len(edges) - 1 AS size,
        unnest(['-inf'::DOUBLE] || edges[2:-2]) AS start, unnest(edges[2:-2] || ['inf'::DOUBLE]) AS stop
    FROM edged
), shares AS (
    SELECT period, variable,
        (len(list_filter(earlier, lambda x: x >= start AND x < stop)) / len(earlier) + 1e-9)
            / (1 + size * 1e-9) AS p,
        (len(list_filter(later, lambda x: x >= start AND x < stop)) / len(later) + 1e-9)
            / (1 + size * 1e-9) AS q
    FROM bins
)
SELECT period, variable, sqrt(abs(sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))) / 2)) AS distance,
    coalesce(distance >= 0.10, false) AS drifted
FROM wanted LEFT JOIN shares USING (period, variable)
GROUP BY 1, 2
