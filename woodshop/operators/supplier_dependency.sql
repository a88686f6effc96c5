-- Parts that only one supplier offers, with the products and sales that hang on them.
WITH sole AS (SELECT part_id, any_value(supplier_id) AS supplier_id FROM supplier_offers WHERE part_id IN (SELECT part_id FROM part_master)
              GROUP BY part_id HAVING count(DISTINCT supplier_id) = 1),
h AS (SELECT DISTINCT s.supplier_id, r.product_id FROM (SELECT product_id, unnest(recipe) AS e FROM product_master) r JOIN sole s ON s.part_id = r.e.part_id),
v AS (SELECT product_id, sum(quantity * unit_price * (1 - COALESCE(order_discount, 0))) AS v
      FROM (SELECT DISTINCT * FROM order_lines) JOIN (SELECT DISTINCT * FROM furniture_orders) USING (order_id)
      WHERE order_date <= TIMESTAMP '${as_of}' AND order_date > TIMESTAMP '${as_of}' - INTERVAL 1 YEAR GROUP BY 1)
SELECT n.supplier_id, c.code_name, n.parts, COALESCE(p.products, 0), round(COALESCE(p.v, 0), 2)
FROM (SELECT supplier_id, count(*) AS parts FROM sole GROUP BY 1) n
LEFT JOIN (SELECT supplier_id, count(*) AS products, sum(v) AS v FROM h LEFT JOIN v USING (product_id) GROUP BY 1) p USING (supplier_id)
LEFT JOIN code_lists c ON c.list_name = 'supplier' AND c.code_id = n.supplier_id
