-- Per product category: sales, parts consumed, parts cost and income, one line counted per priced recipe entry.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_discount FROM (SELECT DISTINCT * FROM furniture_orders)),
avgp AS (
  SELECT part_id, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.0001 AS avg_price
  FROM (SELECT part_id, CAST(sum(price) * 10000 AS HUGEINT) AS s, count(price) AS n
        FROM supplier_offers WHERE price IS NOT NULL GROUP BY part_id)),
rec AS (SELECT p.product_id, p.category_id, u.r.part_id AS part_id, u.r.quantity_needed AS qn
        FROM product_master p, unnest(p.recipe) AS u(r)),
pairs AS (
  SELECT rec.category_id,
         ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) AS rev,
         ol.quantity * rec.qn * a.avg_price AS cost
  FROM ol JOIN fo ON fo.order_id = ol.order_id
  JOIN rec ON rec.product_id = ol.product_id
  JOIN avgp a ON a.part_id = rec.part_id),
pa AS (SELECT category_id, sum(rev) AS s, sum(cost) AS c FROM pairs GROUP BY category_id),
cons AS (SELECT rec.category_id, sum(CAST(ol.quantity AS BIGINT) * rec.qn) AS q
         FROM ol JOIN rec ON rec.product_id = ol.product_id GROUP BY rec.category_id)
SELECT k.code_id AS category_id, k.code_name AS category_name,
       CAST(round(pa.s, 2) AS DECIMAL(18,2)) AS total_sales_value,
       CAST(cons.q AS BIGINT) AS total_parts_consumed,
       CAST(round(pa.c, 2) AS DECIMAL(18,2)) AS total_estimated_parts_cost,
       CAST(round(pa.s - pa.c, 2) AS DECIMAL(18,2)) AS net_income_after_parts
FROM code_lists k LEFT JOIN pa ON pa.category_id = k.code_id LEFT JOIN cons ON cons.category_id = k.code_id
WHERE k.list_name = 'product_category'
