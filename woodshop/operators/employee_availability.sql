-- Active production staff: end of running work and next leave at ${as_of}.
WITH sh AS (SELECT DISTINCT * FROM status_history),
running AS (SELECT subject_id AS production_id, planned_end_date FROM sh WHERE track = 'production' AND status_id = 2 AND end_date IS NULL),
crew AS (SELECT p.production_id, u.c.employee_id AS employee_id FROM production_runs p, unnest(p.crew) AS u(c)),
busy AS (SELECT crew.employee_id, max(running.planned_end_date) AS af FROM crew JOIN running ON running.production_id = crew.production_id GROUP BY crew.employee_id),
lv AS (SELECT s.employee_id, u.l.start_date AS start_date FROM staff_members s, unnest(s.leaves) AS u(l)),
nxt AS (SELECT employee_id, min(start_date) AS d FROM lv WHERE CAST(start_date AS TIMESTAMP) >= TIMESTAMP '${as_of}' GROUP BY employee_id)
SELECT s.employee_id, s.first_name || ' ' || s.last_name AS full_name, s.email, k.code_name AS role,
       busy.af AS available_from, nxt.d AS next_time_off,
       CASE WHEN busy.af IS NOT NULL THEN 'Pracuje' ELSE 'Dostępny teraz' END AS current_state
FROM staff_members s JOIN code_lists k ON k.list_name = 'role' AND k.code_id = s.role_id
LEFT JOIN busy ON busy.employee_id = s.employee_id LEFT JOIN nxt ON nxt.employee_id = s.employee_id
WHERE s.role_id IN (1, 2, 3) AND COALESCE(s.is_active, true)
