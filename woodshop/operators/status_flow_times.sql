-- Moves between successive status rows of a subject: their number, duration and lateness.
SELECT track, status_id, next_status, count(*), avg(days), max(days), count(*) FILTER (next_start > planned_end_date)
FROM (SELECT *, epoch_us(next_start - start_date) / 86400000000.0 AS days FROM (
        SELECT *, lead(status_id) OVER w AS next_status, lead(start_date) OVER w AS next_start FROM (SELECT DISTINCT * FROM status_history)
        WINDOW w AS (PARTITION BY track, subject_id ORDER BY start_date, row_id)))
WHERE next_start IS NOT NULL GROUP BY ALL
