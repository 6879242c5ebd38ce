SELECT *, date_trunc('month', position_date)::DATE AS period,
    CASE WHEN order_suppressed THEN 'phantom_on_order' WHEN inbound_overdue THEN 'stale_lead_time'
        WHEN physical <= 0 AND book > 0 THEN 'unrecorded_consumption' ELSE 'other' END AS cause
FROM daily_positions
