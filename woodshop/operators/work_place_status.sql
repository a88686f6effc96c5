-- Every work place with its running productions, or free.
WITH sh AS (SELECT DISTINCT * FROM status_history),
running AS (
  SELECT p.work_place_id, p.production_id, pm.product_name AS current_product, r.start_date, r.planned_end_date AS estimated_free_date,
         p.supervisor_id, e.first_name || ' ' || e.last_name AS supervisor_name
  FROM sh r JOIN production_runs p ON p.production_id = r.subject_id
  JOIN product_master pm ON pm.product_id = p.product_id
  JOIN staff_members e ON e.employee_id = p.supervisor_id
  WHERE r.track = 'production' AND r.status_id = 2 AND r.end_date IS NULL)
SELECT k.code_id AS work_place_id, k.code_name AS work_place_description, running.production_id, running.current_product,
       running.start_date, running.estimated_free_date, running.supervisor_id, running.supervisor_name,
       CASE WHEN running.production_id IS NOT NULL THEN 'Zajęte' ELSE 'Wolne' END AS workplace_status
FROM code_lists k LEFT JOIN running ON running.work_place_id = k.code_id
WHERE k.list_name = 'work_place'
