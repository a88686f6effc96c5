-- List price against parts cost at average offer prices, per product.
WITH avgp AS (
  SELECT part_id, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.0001 AS avg_price
  FROM (SELECT part_id, CAST(sum(price) * 10000 AS HUGEINT) AS s, count(price) AS n
        FROM supplier_offers WHERE price IS NOT NULL GROUP BY part_id)),
rec AS (SELECT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS qn FROM product_master p, unnest(p.recipe) AS u(r)),
cost AS (SELECT rec.product_id, sum(rec.qn * a.avg_price) AS c FROM rec JOIN avgp a ON a.part_id = rec.part_id GROUP BY rec.product_id),
x AS (SELECT p.product_id, p.product_name, p.base_price, COALESCE(cost.c, 0) AS c FROM product_master p LEFT JOIN cost ON cost.product_id = p.product_id),
y AS (SELECT *, CAST((base_price - c) * 10000 AS HUGEINT) AS m4, CAST(base_price * 10000 AS HUGEINT) AS b4 FROM x)
SELECT product_id, product_name,
       CAST(round(base_price, 2) AS DECIMAL(18,2)) AS product_sale_price,
       CAST(round(c, 2) AS DECIMAL(18,2)) AS total_parts_cost,
       CAST(round(base_price - c, 2) AS DECIMAL(18,2)) AS gross_profit_margin,
       CASE WHEN base_price > 0 THEN CAST(CAST(sign(m4) * ((2 * abs(m4) * 10000 + b4) // (2 * b4)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
            ELSE CAST(0 AS DECIMAL(18,2)) END AS margin_percentage
FROM y
