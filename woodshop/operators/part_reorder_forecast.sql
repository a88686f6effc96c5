-- Per part needed by planned (not started) productions: units needed, stock, units on the way and shortage.
WITH sh AS (SELECT DISTINCT * FROM status_history),
latest AS (SELECT * FROM sh WHERE track = 'production' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1),
planned AS (SELECT subject_id AS production_id FROM latest WHERE status_id = 1 AND end_date IS NULL),
rec AS (SELECT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS qn FROM product_master p, unnest(p.recipe) AS u(r)),
needs AS (SELECT rec.part_id, sum(CAST(rec.qn AS BIGINT) * r.quantity) AS needed_units, count(DISTINCT r.production_id) AS productions
          FROM planned JOIN production_runs r ON r.production_id = planned.production_id JOIN rec ON rec.product_id = r.product_id
          GROUP BY rec.part_id),
pend AS (SELECT o.part_id, sum(CAST(pp.pack_quantity AS BIGINT) * COALESCE(o.pack_size, 1)) AS pending_units
         FROM (SELECT DISTINCT * FROM part_purchases) pp JOIN supplier_offers o ON o.offer_id = pp.offer_id
         WHERE pp.order_delivered IS NULL GROUP BY o.part_id)
SELECT n.part_id, pm.part_name, pm.stock.available_units AS available_units,
       CAST(COALESCE(pend.pending_units, 0) AS BIGINT) AS pending_units, CAST(n.needed_units AS BIGINT) AS needed_units,
       n.productions,
       CAST(greatest(n.needed_units - COALESCE(pm.stock.available_units, 0) - COALESCE(pend.pending_units, 0), 0) AS BIGINT) AS shortage
FROM needs n JOIN part_master pm ON pm.part_id = n.part_id LEFT JOIN pend ON pend.part_id = n.part_id
