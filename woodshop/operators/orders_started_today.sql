-- Orders whose current status started on the date of ${as_of}.
WITH fo AS (SELECT order_id, client_id FROM (SELECT DISTINCT * FROM furniture_orders)),
sh AS (SELECT DISTINCT * FROM status_history),
lr AS (SELECT * FROM sh WHERE track = 'order' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1)
SELECT fo.order_id, fo.client_id, k.code_name AS status_name, lr.start_date AS status_started_at
FROM fo JOIN lr ON lr.subject_id = fo.order_id
JOIN code_lists k ON k.list_name = 'order_status' AND k.code_id = lr.status_id
WHERE CAST(lr.start_date AS DATE) = CAST(TIMESTAMP '${as_of}' AS DATE)
