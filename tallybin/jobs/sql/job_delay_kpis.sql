SELECT date_trunc('month', due_date)::DATE AS period, count(*) AS jobs,
    count(*) FILTER (delay_days > 0) AS held_jobs, sum(greatest(delay_days, 0))::BIGINT AS held_days,
    coalesce(median(delay_days) FILTER (delay_days > 0), 0) AS held_days_median,
    count(*) FILTER (completed_date > due_date) AS late_jobs,
    count(*) FILTER (completed_date > due_date AND delay_days > 0) AS late_for_material
FROM production_orders
GROUP BY 1
