-- uses: monthly_rates, article_features
SELECT canonical_item_number, origin, greatest(1, round_even(lead_days / 30, 0))::INT AS h,
    list_sum(y[t + 1:t + h]) AS target,
    CASE WHEN t + h >= 31 THEN 'test' WHEN t + h >= 25 AND t + 2 * h <= 31 THEN 'validation'
        WHEN t + 2 * h <= 25 THEN 'train' ELSE 'gap' END AS split,
    round(y[t], 9) AS lag_1, round(y[t - 1], 9) AS lag_2, round(y[t - 2], 9) AS lag_3,
    round(y[t - 5], 9) AS lag_6, round(y[t - 11], 9) AS lag_12,
    round(ma3, 9) AS mean_3, round(ma6, 9) AS mean_6, round(list_avg(past[-12:]), 9) AS mean_12,
    round(list_stddev_pop(past[-3:]), 9) AS std_3,
    round(list_stddev_pop(past[-6:]), 9) AS std_6,
    round(list_stddev_pop(past[-12:]), 9) AS std_12,
    len(list_filter(past[-3:], lambda x: x > 0))::INT AS nz_3,
    len(list_filter(past[-6:], lambda x: x > 0))::INT AS nz_6,
    len(list_filter(past[-12:], lambda x: x > 0))::INT AS nz_12,
    (t - coalesce(list_max(hits), 0))::INT AS months_since,
    round(list_avg(past), 9) AS mean_all,
    round(coalesce(list_stddev_pop(past) / nullif(list_avg(past), 0), 0), 9) AS cv_all,
    round(ma3 - ma6, 9) AS trend_3_6, round(y[t] / (ma6 + 1), 9) AS ratio_1_6,
    month(origin)::INT AS month_no, quarter(origin)::INT AS quarter_no,
    (month(origin) IN (1, 4, 7, 10))::INT AS is_quarter_start,
    std_cost, std_cost AS price, lead_days, annual, seg_code, abc_code, cls_code
FROM monthly_rates JOIN article_features USING (canonical_item_number)
WHERE series = 'clean' AND t + h <= 42
