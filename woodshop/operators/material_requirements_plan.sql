-- Products to produce for waiting orders, then parts to buy, each netted against stock and what is on the way.
WITH sh AS (SELECT DISTINCT * FROM status_history),
waiting AS (SELECT subject_id AS order_id FROM sh WHERE track = 'order' GROUP BY subject_id HAVING arg_max(status_id, row_id) = 1),
prod AS (SELECT subject_id AS production_id, max(status_id) = 1 AS planned FROM sh
         WHERE track = 'production' AND end_date IS NULL GROUP BY subject_id HAVING bool_or(status_id IN (1, 2))),
coming AS (SELECT r.product_id, sum(r.quantity) AS units, COALESCE(sum(r.quantity) FILTER (planned), 0) AS planned
           FROM production_runs r JOIN prod USING (production_id) GROUP BY r.product_id),
asked AS (SELECT product_id, sum(quantity) AS gross FROM (SELECT DISTINCT * FROM order_lines)
          WHERE order_id IN (SELECT order_id FROM waiting) GROUP BY product_id),
products AS (SELECT a.product_id AS item_id, a.gross, COALESCE(m.stock.available_units, 0) AS stock, COALESCE(c.units, 0) AS coming
             FROM asked a LEFT JOIN product_master m USING (product_id) LEFT JOIN coming c USING (product_id) WHERE a.gross > 0),
made AS (SELECT m.product_id, unnest(m.recipe) AS e, COALESCE(greatest(p.gross - p.stock - p.coming, 0), 0) + COALESCE(c.planned, 0) AS units
         FROM product_master m LEFT JOIN products p ON p.item_id = m.product_id LEFT JOIN coming c USING (product_id)),
needed AS (SELECT e.part_id AS part_id, sum(e.quantity_needed * units) AS gross FROM made GROUP BY ALL HAVING gross > 0),
ordered AS (SELECT o.part_id, sum(b.pack_quantity * COALESCE(o.pack_size, 1)) AS units
            FROM (SELECT DISTINCT * FROM part_purchases) b JOIN supplier_offers o USING (offer_id) WHERE b.order_delivered IS NULL GROUP BY o.part_id),
parts AS (SELECT n.part_id AS item_id, n.gross, COALESCE(m.stock.available_units, 0) AS stock, COALESCE(o.units, 0) AS coming
          FROM needed n LEFT JOIN part_master m USING (part_id) LEFT JOIN ordered o USING (part_id))
SELECT level, item_id, CAST(gross AS BIGINT), CAST(stock AS BIGINT), CAST(coming AS BIGINT), CAST(greatest(gross - stock - coming, 0) AS BIGINT)
FROM (SELECT 'product' AS level, * FROM products UNION ALL SELECT 'part', * FROM parts)
