-- Each simple method's forecast of one month, at every origin t with a year behind it.
-- uses: monthly_series
WITH origins AS (SELECT *, unnest(range(12, 42)) AS t FROM monthly_series),
pasts AS (
    SELECT *, y[1:t] AS past, list_filter(range(1, t + 1), lambda i: y[i] > 0) AS hits FROM origins
)
SELECT *, (DATE '2023-01-01' + to_months(t::INT))::DATE AS origin, y[t + 1] AS actual,
    y[t] AS naive, y[t - 11] AS snaive, list_avg(y[t - 2:t]) AS ma3, list_avg(y[t - 5:t]) AS ma6,
    list_reduce(past, lambda level, x: 0.3 * x + 0.7 * level) AS ses,
    CASE WHEN len(hits) = 0 THEN 0 ELSE 0.95
        * list_reduce(list_select(y, hits), lambda level, x: 0.1 * x + 0.9 * level)
        / list_reduce(
            list_transform(hits, lambda hit, i: (hit - if(i = 1, 0, hits[i - 1]))::DOUBLE),
            lambda level, x: 0.1 * x + 0.9 * level)
    END AS croston
FROM pasts
