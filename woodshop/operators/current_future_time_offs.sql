-- Leaves running on or after the date of ${as_of}.
SELECT DISTINCT s.employee_id, s.first_name, s.last_name, u.l.start_date AS start_date, u.l.end_date AS end_date,
       CAST(u.l.end_date - u.l.start_date + 1 AS INT) AS duration_days, u.l.reason AS reason
FROM staff_members s, unnest(s.leaves) AS u(l)
WHERE u.l.end_date >= CAST(TIMESTAMP '${as_of}' AS DATE)
