-- Open orders past their planned end at ${as_of}, not completed, on hold, cancelled or returned.
WITH fo AS (SELECT order_id, order_date FROM (SELECT DISTINCT * FROM furniture_orders)),
sh AS (SELECT DISTINCT * FROM status_history),
lr AS (SELECT * FROM sh WHERE track = 'order' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1)
SELECT fo.order_id, fo.order_date, lr.planned_end_date AS current_deadline, k.code_name AS current_status,
       CAST(CAST(TIMESTAMP '${as_of}' AS DATE) - CAST(lr.planned_end_date AS DATE) AS INT) AS days_overdue
FROM fo JOIN lr ON lr.subject_id = fo.order_id
JOIN code_lists k ON k.list_name = 'order_status' AND k.code_id = lr.status_id
WHERE lr.status_id NOT IN (3, 4, 5, 6) AND lr.end_date IS NULL AND lr.planned_end_date < TIMESTAMP '${as_of}'
