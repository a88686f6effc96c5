-- Estimated delivery per order at ${as_of}: stock, open production, or backlog plus part lead times.
WITH ol AS (SELECT DISTINCT item_id, order_id, product_id, quantity FROM order_lines),
sh AS (SELECT DISTINCT * FROM status_history),
pm AS (SELECT product_id, COALESCE(needed_hours, 1) AS h, stock.available_units AS su FROM product_master),
op AS (SELECT r.subject_id AS production_id, r.status_id, r.planned_end_date, p.product_id, p.quantity, pm.h
       FROM sh r JOIN production_runs p ON p.production_id = r.subject_id JOIN pm ON pm.product_id = p.product_id
       WHERE r.track = 'production' AND r.end_date IS NULL AND r.status_id IN (1, 2)),
bk AS (SELECT COALESCE(sum(CAST(quantity AS BIGINT) * h), 0) AS backlog FROM op),
w AS (SELECT count(*) AS places FROM code_lists WHERE list_name = 'work_place'),
pp AS (SELECT product_id, count(*) AS n_open,
              max(CASE WHEN status_id = 2 THEN planned_end_date ELSE TIMESTAMP '${as_of}' + (quantity * h) * INTERVAL 1 HOUR END) AS ready
       FROM op GROUP BY product_id),
lead AS (SELECT part_id, min(delivery_days) AS lead FROM supplier_offers WHERE delivery_days IS NOT NULL GROUP BY part_id),
rec AS (SELECT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS qn FROM product_master p, unnest(p.recipe) AS u(r)),
short AS (SELECT ol.item_id, ol.order_id, ol.product_id, ol.quantity, max(lead.lead) AS longest
          FROM ol JOIN rec ON rec.product_id = ol.product_id
          JOIN part_master pt ON pt.part_id = rec.part_id
          JOIN lead ON lead.part_id = rec.part_id
          WHERE pt.stock IS NOT NULL AND pt.stock.available_units < rec.qn * ol.quantity
          GROUP BY ALL),
dated AS (
  SELECT ol.order_id,
         CASE WHEN pm.su >= ol.quantity THEN TIMESTAMP '${as_of}'
              WHEN pp.n_open IS NOT NULL THEN pp.ready
              ELSE TIMESTAMP '${as_of}' + CAST(ceil(bk.backlog / w.places / 24) + COALESCE(short.longest, 0)
                   + ceil(ol.quantity * COALESCE(pm.h, 1) / 24) AS INT) * INTERVAL 1 DAY END AS line_date,
         COALESCE(pp.n_open, 0) > 1 AS multi
  FROM ol LEFT JOIN pm ON pm.product_id = ol.product_id LEFT JOIN pp ON pp.product_id = ol.product_id
  LEFT JOIN short ON short.item_id = ol.item_id AND short.order_id = ol.order_id AND short.product_id = ol.product_id
       AND short.quantity = ol.quantity
  CROSS JOIN bk CROSS JOIN w)
SELECT order_id, max(line_date) + INTERVAL 2 DAY AS estimated_date, bool_or(multi) AS multi_production
FROM dated GROUP BY order_id
