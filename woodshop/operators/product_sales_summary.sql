-- Units sold over all lines and sales value over lines of existing orders, per product.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_discount FROM (SELECT DISTINCT * FROM furniture_orders))
SELECT p.product_id, p.product_name,
       CAST(sum(ol.quantity) AS BIGINT) AS total_units_sold,
       CAST(round(sum(CASE WHEN fo.order_id IS NOT NULL THEN ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) END), 2) AS DECIMAL(18,2)) AS total_sales_value
FROM product_master p LEFT JOIN ol ON ol.product_id = p.product_id LEFT JOIN fo ON fo.order_id = ol.order_id
GROUP BY p.product_id, p.product_name
