-- Open production work of the employee found by '${info}'.
WITH sh AS (SELECT DISTINCT * FROM status_history),
crew AS (SELECT p.production_id, p.product_id, p.quantity, p.supervisor_id, u.c.employee_id AS employee_id, u.c.hours_logged AS hours_logged
         FROM production_runs p, unnest(p.crew) AS u(c))
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.email, crew.production_id, pm.product_name,
       crew.quantity AS quantity_to_make, k.code_name AS production_current_status, crew.hours_logged, crew.supervisor_id,
       COALESCE(s.first_name, '') || ' ' || COALESCE(s.last_name, '') AS production_supervisor_name, s.email AS production_supervisor_email
FROM staff_members e JOIN crew ON crew.employee_id = e.employee_id
JOIN sh r ON r.track = 'production' AND r.subject_id = crew.production_id AND r.end_date IS NULL
JOIN code_lists k ON k.list_name = 'production_status' AND k.code_id = r.status_id
JOIN product_master pm ON pm.product_id = crew.product_id
JOIN staff_members s ON s.employee_id = crew.supervisor_id
WHERE CAST(e.employee_id AS VARCHAR) = '${info}' OR lower(trim(e.email)) = lower(trim('${info}'))
