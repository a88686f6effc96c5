-- Latest order date per product sold on an existing order.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_date FROM (SELECT DISTINCT * FROM furniture_orders))
SELECT p.product_id, p.product_name, max(fo.order_date) AS last_order_date
FROM product_master p JOIN ol ON ol.product_id = p.product_id JOIN fo ON fo.order_id = ol.order_id
GROUP BY p.product_id, p.product_name
