-- Crews of all productions with member roles, hours and supervisor.
WITH crew AS (SELECT p.production_id, p.product_id, p.supervisor_id, u.c.employee_id AS employee_id, u.c.hours_logged AS hours_logged
              FROM production_runs p, unnest(p.crew) AS u(c))
SELECT crew.production_id, pm.product_name, crew.employee_id, m.first_name || ' ' || m.last_name AS employee_full_name,
       k.code_name AS employee_role, crew.hours_logged, crew.supervisor_id AS production_supervisor_id,
       s.first_name || ' ' || s.last_name AS production_supervisor_name
FROM crew JOIN product_master pm ON pm.product_id = crew.product_id
JOIN staff_members m ON m.employee_id = crew.employee_id
JOIN code_lists k ON k.list_name = 'role' AND k.code_id = m.role_id
JOIN staff_members s ON s.employee_id = crew.supervisor_id
