-- uses: error_register, reorder_queue, model_monitoring
WITH stored (dataset, stage_no, stage, row_count) AS (
    SELECT 'lead_time_stats', 1, 'remediate', count(*) FROM lead_time_stats
    UNION ALL SELECT 'parameter_recommendations', 1, 'remediate', count(*) FROM parameter_recommendations
    UNION ALL SELECT 'error_register', 2, 'warehouse', count(*) FROM error_register
    UNION ALL SELECT 'weekly_usage', 2, 'warehouse', count(*) FROM weekly_usage
    UNION ALL SELECT 'item_attributes', 2, 'warehouse', count(*) FROM item_attributes
    UNION ALL SELECT 'inventory_position', 2, 'warehouse', count(*) FROM inventory_position
    UNION ALL SELECT 'weekly_forecasts', 3, 'forecast', count(*) FROM weekly_forecasts
    UNION ALL SELECT 'reorder_schedule', 4, 'policy', count(*) FROM reorder_schedule
    UNION ALL SELECT 'reorder_queue', 5, 'publish', count(*) FROM reorder_queue
    UNION ALL SELECT 'model_monitoring', 5, 'publish', count(*) FROM model_monitoring
)
SELECT *, if(stage_no <= 2, 1, 2) AS attempt FROM stored
