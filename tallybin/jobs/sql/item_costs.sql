WITH medians AS (
    SELECT *, median(standard_cost) OVER () AS overall,
        if(item_class IS NULL, NULL, median(standard_cost) OVER (PARTITION BY item_class)) AS of_class
    FROM item_master
)
SELECT item_number, coalesce(standard_cost, of_class, overall) AS unit_cost,
    CASE WHEN standard_cost IS NOT NULL THEN 'own' WHEN of_class IS NOT NULL THEN 'class' ELSE 'overall' END
        AS cost_source
FROM medians
