-- Total leave days per employee, both ends counted.
SELECT s.employee_id, s.first_name, s.last_name, CAST(sum(u.l.end_date - u.l.start_date + 1) AS BIGINT) AS total_days_off
FROM staff_members s, unnest(s.leaves) AS u(l)
GROUP BY s.employee_id, s.first_name, s.last_name
