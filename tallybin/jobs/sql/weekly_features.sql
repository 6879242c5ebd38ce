-- uses: weekly_usage, article_features
WITH grid AS (
    SELECT *, unnest(range(184))::INT AS t, greatest(1, round(lead_days / 7))::INT AS h
    FROM article_features SEMI JOIN weekly_usage USING (canonical_item_number)
), dense AS (
    SELECT g.*, DATE '2022-12-26' + 7 * t AS week_start, coalesce(units, 0) AS y,
        sum(y) OVER (
            PARTITION BY g.canonical_item_number ORDER BY t ROWS BETWEEN CURRENT ROW AND h - 1 FOLLOWING
        ) AS ahead
    FROM grid g LEFT JOIN weekly_usage u
        ON u.canonical_item_number = g.canonical_item_number AND u.week_start = DATE '2022-12-26' + 7 * t
)
SELECT canonical_item_number, week_start, t,
    if(t + h <= 184, ahead, NULL) AS target, h,
    sum(y) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS s4,
    sum(y) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS s13,
    sum(y) OVER (w ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS s26,
    sum(y) OVER (w ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS s52,
    sum((y > 0)::INT) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)::INT AS nz13,
    sum((y > 0)::INT) OVER (w ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)::INT AS nz52,
    t - max(if(y > 0, t, -1)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS since_nz,
    round(if(s13 = 0, 0, stddev_pop(y) OVER (w ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) / (s13 / 13)), 9)
        AS cv13,
    round(s4 / 4 - s13 / 13, 9) AS trend,
    lag(ahead, 52) OVER w AS ly,
    avg(y) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_all,
    week(week_start)::INT AS week_no, month(week_start)::INT AS month_no,
    std_cost, lead_days, annual, seg_code, abc_code, cls_code
FROM dense
WINDOW w AS (PARTITION BY canonical_item_number ORDER BY t)
QUALIFY t >= 52
