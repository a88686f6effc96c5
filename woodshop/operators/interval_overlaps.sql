-- Overlapping leaves per employee, overlapping VAT periods per product, and pairs of open status rows per subject.
WITH lv AS (SELECT DISTINCT s.employee_id AS owner_id, u.l.start_date AS sd, u.l.end_date AS ed, u.l.reason AS r
            FROM staff_members s, unnest(s.leaves) AS u(l)),
lvn AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY sd, ed, r) AS rn FROM lv),
vp AS (SELECT DISTINCT p.product_id AS owner_id, u.v.start_date AS sd, u.v.end_date AS ed, u.v.vat_id AS r
       FROM product_master p, unnest(p.vat_periods) AS u(v)),
vpn AS (SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY sd, ed, r) AS rn FROM vp),
op AS (SELECT DISTINCT * FROM status_history WHERE end_date IS NULL),
opn AS (SELECT *, row_number() OVER (PARTITION BY track, subject_id ORDER BY start_date, row_id) AS rn FROM op)
SELECT 'leave' AS kind, a.owner_id, CAST(NULL AS VARCHAR) AS track,
       CAST(a.sd AS TIMESTAMP) AS first_start, CAST(b.sd AS TIMESTAMP) AS second_start
FROM lvn a JOIN lvn b ON a.owner_id = b.owner_id AND a.rn < b.rn
WHERE a.sd <= COALESCE(a.ed, a.sd) AND b.sd <= COALESCE(b.ed, b.sd)
  AND (a.ed IS NULL OR b.sd <= a.ed) AND (b.ed IS NULL OR a.sd <= b.ed)
UNION ALL
SELECT 'vat', a.owner_id, CAST(NULL AS VARCHAR), CAST(a.sd AS TIMESTAMP), CAST(b.sd AS TIMESTAMP)
FROM vpn a JOIN vpn b ON a.owner_id = b.owner_id AND a.rn < b.rn
WHERE a.sd <= COALESCE(a.ed, a.sd) AND b.sd <= COALESCE(b.ed, b.sd)
  AND (a.ed IS NULL OR b.sd <= a.ed) AND (b.ed IS NULL OR a.sd <= b.ed)
UNION ALL
SELECT 'open_status', a.subject_id, a.track, a.start_date, b.start_date
FROM opn a JOIN opn b ON a.track = b.track AND a.subject_id = b.subject_id AND a.rn < b.rn
