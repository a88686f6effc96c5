-- Active people and their pay below every manager, through all levels.
WITH RECURSIVE up(employee_id, manager_id) AS (
  SELECT employee_id, supervisor_id FROM staff_members WHERE supervisor_id IN (SELECT employee_id FROM staff_members)
  UNION SELECT up.employee_id, s.supervisor_id FROM up JOIN staff_members s ON s.employee_id = up.manager_id
  WHERE s.supervisor_id IN (SELECT employee_id FROM staff_members))
SELECT up.manager_id, count(*) FILTER (a AND s.supervisor_id = up.manager_id), count(*) FILTER (a), round(COALESCE(sum(s.base_salary) FILTER (a), 0), 2)
FROM up JOIN (SELECT *, COALESCE(is_active, true) AS a FROM staff_members) s USING (employee_id)
WHERE up.employee_id <> up.manager_id GROUP BY up.manager_id
