-- uses: forward_accuracy, drift_report, service_kpis
WITH shortages AS (SELECT start_date AS day FROM stockout_episodes WHERE scenario = 'as_is'),
holds AS (SELECT due_date AS day FROM production_orders WHERE delay_days > 0),
errors AS (
    SELECT period, bool_or(segment = 'all' AND 5 * scored >= 4 * forecasts) AS matured,
        bool_or(abs(bias) > 0.10 OR wape > reference_wape + if(segment = 'all', 0.03, 0.05)) AS is_bad,
        bool_or(wape > reference_wape) AS is_worse
    FROM forward_accuracy GROUP BY ALL
), drifts AS (
    SELECT period, count(*) FILTER (drifted AND variable NOT IN ('target', 'forecast'))::INT AS drifted_features,
        bool_or(drifted AND variable = 'target') AS of_target,
        bool_or(drifted AND variable = 'forecast') AS of_forecast
    FROM drift_report GROUP BY ALL
), measured AS (
    SELECT *,
        (SELECT max(fill_gap) FROM service_kpis s WHERE scenario = 'as_is' AND s.period = e.period) AS fill_gap,
        (SELECT count(*) FROM shortages WHERE date_trunc('month', day) = e.period) AS stockouts,
        (SELECT count(*) FROM holds WHERE date_trunc('month', day) = e.period) AS held_jobs
    FROM errors e JOIN drifts USING (period)
), classed AS (
    SELECT period, matured, drifted_features, fill_gap, stockouts, held_jobs, CASE
        WHEN matured AND is_bad THEN 'RETRAIN'
        WHEN (matured AND is_worse) OR fill_gap > 0.01
            OR stockouts > (SELECT count(*) / 12 FROM shortages WHERE year(day) = 2025)
            OR held_jobs > (SELECT count(*) / 12 FROM holds WHERE year(day) = 2025)
            OR (matured AND of_target)::INT + of_forecast::INT + (drifted_features > 3)::INT >= 2
            THEN 'INVESTIGATE'
        ELSE 'HEALTHY' END AS status
    FROM measured
)
SELECT *, if(
    (SELECT arg_max(status, period) FROM classed WHERE matured) = 'RETRAIN', 'RETRAIN',
    (SELECT arg_max(status, period) FROM classed)) AS verdict
FROM classed
