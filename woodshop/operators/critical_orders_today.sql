-- Orders whose current status is planned to end on the date of ${as_of}, not completed or cancelled.
WITH fo AS (SELECT order_id, client_id FROM (SELECT DISTINCT * FROM furniture_orders)),
sh AS (SELECT DISTINCT * FROM status_history),
lr AS (SELECT * FROM sh WHERE track = 'order' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1)
SELECT fo.order_id, COALESCE(c.company_name, c.first_name || ' ' || c.last_name) AS client_name,
       lr.planned_end_date, k.code_name AS status_name
FROM fo JOIN lr ON lr.subject_id = fo.order_id
JOIN code_lists k ON k.list_name = 'order_status' AND k.code_id = lr.status_id
LEFT JOIN customer_accounts c ON c.client_id = fo.client_id
WHERE lr.status_id NOT IN (4, 5) AND CAST(lr.planned_end_date AS DATE) = CAST(TIMESTAMP '${as_of}' AS DATE)
