WITH named AS (
    SELECT supplier_id, supplier_name,
        regexp_replace(lower(regexp_replace(supplier_name, '[^A-Za-z]', '', 'g')), '(inc|llc|ltd|plc|co)$', '')
            AS name_norm
    FROM supplier_master
)
SELECT *, count(*) OVER (PARTITION BY name_norm) AS record_count
FROM named WHERE name_norm <> ''
QUALIFY record_count > 1
