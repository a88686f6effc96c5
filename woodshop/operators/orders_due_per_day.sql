-- Open current order statuses per planned end day.
WITH sh AS (SELECT DISTINCT * FROM status_history),
lr AS (SELECT * FROM sh WHERE track = 'order' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1)
SELECT CAST(planned_end_date AS DATE) AS planned_date, count(DISTINCT subject_id) AS total_orders_to_finish
FROM lr WHERE end_date IS NULL GROUP BY 1
