-- Every production status row with planned and actual end, delay days and label at ${as_of}.
WITH sh AS (SELECT DISTINCT * FROM status_history),
pd AS (
  SELECT r.row_id, p.production_id, pm.product_name, p.quantity, r.start_date, r.planned_end_date, r.end_date AS actual_end_date,
         CASE WHEN r.end_date IS NOT NULL AND r.end_date > r.planned_end_date THEN CAST(CAST(r.end_date AS DATE) - CAST(r.planned_end_date AS DATE) AS INT)
              WHEN r.end_date IS NULL AND TIMESTAMP '${as_of}' > r.planned_end_date THEN CAST(CAST(TIMESTAMP '${as_of}' AS DATE) - CAST(r.planned_end_date AS DATE) AS INT)
              ELSE 0 END AS delay_days,
         p.supervisor_id, p.work_place_id,
         CASE WHEN (r.end_date IS NOT NULL AND r.end_date > r.planned_end_date) OR (r.end_date IS NULL AND TIMESTAMP '${as_of}' > r.planned_end_date) THEN 'Opóźnienie'
              WHEN r.end_date IS NULL AND r.status_id = 2 THEN 'W produkcji' ELSE 'W terminie / Planowo' END AS status_delay
  FROM sh r JOIN production_runs p ON p.production_id = r.subject_id JOIN product_master pm ON pm.product_id = p.product_id
  WHERE r.track = 'production')
SELECT * FROM pd
