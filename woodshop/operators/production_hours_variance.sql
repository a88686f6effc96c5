-- Planned against worked hours of finished productions, by product.
SELECT product_id, count(*), CAST(sum(quantity) AS BIGINT), CAST(sum(quantity) * any_value(needed_hours) AS BIGINT), CAST(sum(worked) AS BIGINT),
       CASE WHEN sum(quantity) > 0 THEN sum(worked) / CAST(sum(quantity) AS DOUBLE) END
FROM production_runs JOIN product_master USING (product_id)
JOIN (SELECT production_id, sum(COALESCE(hours, 0)) AS worked FROM (SELECT DISTINCT * FROM work_log) GROUP BY 1) USING (production_id)
WHERE production_id IN (SELECT subject_id FROM status_history WHERE track = 'production' AND status_id = 5)
GROUP BY product_id
