-- Productions planned at ${as_of} for stocked products at or below minimum without a planned or running production.
WITH sh AS (SELECT DISTINCT * FROM status_history),
busy AS (SELECT DISTINCT r.product_id FROM sh JOIN production_runs r ON r.production_id = sh.subject_id
         WHERE sh.track = 'production' AND sh.end_date IS NULL AND sh.status_id IN (1, 2)),
s AS (SELECT product_id, needed_hours, stock.available_units AS a, stock.min_units AS mn,
             CAST(trunc(0.8 * stock.max_units - stock.available_units) AS BIGINT) AS q
      FROM product_master WHERE stock IS NOT NULL)
SELECT product_id, CAST(q AS INT) AS quantity, CAST(1 AS BIGINT) AS supervisor_id,
       TIMESTAMP '${as_of}' + CAST(ceil(q * COALESCE(needed_hours, 1) / 24) AS INT) * INTERVAL 1 DAY AS planned_end_date
FROM s WHERE a <= mn AND q > 0 AND product_id NOT IN (SELECT product_id FROM busy)
