-- uses: weekly_features
WITH options AS (
    SELECT canonical_item_number, if(t = 157, DATE '2026-01-01', week_start) AS origin,
        if(t >= 157, 'forward', 'test') AS phase, t, h, segment, if(t + h <= 183, target, NULL) AS actual,
        unnest(['ma4', 'ma13', 'ma52', 'snaive']) AS method, unnest(range(4)) AS preference,
        unnest([s4 / 4 * h, s13 / 13 * h, s52 / 52 * h, ly]) AS base_forecast
    FROM weekly_features JOIN item_attributes USING (canonical_item_number)
    WHERE t >= 157 OR (t >= 106 AND t + h <= 157)
), chosen AS (
    SELECT segment, method AS best, sum(actual) / nullif(sum(base_forecast), 0) AS factor
    FROM options WHERE phase = 'test'
    GROUP BY segment, method, preference
    QUALIFY row_number() OVER (
        PARTITION BY segment ORDER BY round(sum(abs(base_forecast - actual)), 6), preference) = 1
)
SELECT canonical_item_number, origin, phase, t, h, segment, method, base_forecast,
    coalesce(factor, 1) AS bias_factor, base_forecast * bias_factor AS forecast, actual
FROM options LEFT JOIN chosen USING (segment)
WHERE method = coalesce(best, 'ma52')
