-- Per supervisor: supervised production status rows and how many are late at ${as_of}.
WITH sh AS (SELECT DISTINCT * FROM status_history)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS supervisor_name,
       count(*) AS total_supervised,
       count(CASE WHEN (r.end_date IS NOT NULL AND r.end_date > r.planned_end_date) OR (r.end_date IS NULL AND TIMESTAMP '${as_of}' > r.planned_end_date) THEN 1 END) AS count_of_delayed_productions
FROM staff_members e JOIN production_runs p ON p.supervisor_id = e.employee_id
JOIN sh r ON r.track = 'production' AND r.subject_id = p.production_id
GROUP BY e.employee_id, e.first_name, e.last_name
