-- uses: position_causes
WITH short AS (FROM position_causes WHERE is_short),
starts AS (
    FROM short s ANTI JOIN short before ON before.scenario = s.scenario
        AND before.item_number = s.item_number AND before.position_date = s.position_date - 1
)
SELECT s.scenario, s.item_number, s.position_date AS start_date, max(d.position_date) AS end_date,
    count(*)::INT AS days_short, sum(d.unmet) AS unmet_units, s.cause
FROM short d ASOF JOIN starts s
    ON s.scenario = d.scenario AND s.item_number = d.item_number AND d.position_date >= s.position_date
GROUP BY ALL
