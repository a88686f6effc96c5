-- Per company clients: order lines, total and mean line value after discount, last order date.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, client_id, order_date, order_discount FROM (SELECT DISTINCT * FROM furniture_orders)),
x AS (
  SELECT c.client_id, c.company_name, c.nip, fo.order_date,
         ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) AS v
  FROM customer_accounts c JOIN fo ON fo.client_id = c.client_id JOIN ol ON ol.order_id = fo.order_id
  WHERE c.company_name IS NOT NULL),
g AS (SELECT client_id, company_name, nip, count(*) AS n_lines, sum(v) AS s, count(v) AS n, CAST(sum(v) * 1000000 AS HUGEINT) AS s6, max(order_date) AS last_order_date
      FROM x GROUP BY ALL)
SELECT client_id, company_name, nip, n_lines AS total_orders_count,
       CAST(round(s, 2) AS DECIMAL(18,2)) AS total_orders_value,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s6) * ((2 * abs(s6) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS average_order_value,
       last_order_date
FROM g
