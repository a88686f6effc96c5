-- Per employee and month: hours and days worked against days of leave.
WITH w AS (SELECT employee_id, date_trunc('month', work_date)::DATE AS month, sum(COALESCE(hours, 0)) AS hours, count(DISTINCT work_date) AS days
           FROM (SELECT DISTINCT * FROM work_log) GROUP BY ALL),
off AS (SELECT DISTINCT employee_id, unnest(generate_series(l.start_date, l.end_date, INTERVAL 1 DAY))::DATE AS d
        FROM (SELECT employee_id, unnest(leaves) AS l FROM staff_members)),
v AS (SELECT employee_id, date_trunc('month', d)::DATE AS month, count(*) AS days FROM off GROUP BY ALL)
SELECT employee_id, month, CAST(COALESCE(w.hours, 0) AS BIGINT), COALESCE(w.days, 0), COALESCE(v.days, 0) FROM w FULL JOIN v USING (employee_id, month)
