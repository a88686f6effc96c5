-- Lines bought by client '${client_info}' from ${date_from} up to ${as_of}.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, client_id, order_date, order_discount FROM (SELECT DISTINCT * FROM furniture_orders))
SELECT ol.item_id, c.client_id, c.email AS client_email, fo.order_id, fo.order_date, p.product_name, ol.quantity,
       CAST(round(ol.unit_price, 2) AS DECIMAL(18,2)) AS unit_price, fo.order_discount,
       CAST(round(ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)), 2) AS DECIMAL(18,2)) AS final_line_value
FROM customer_accounts c JOIN fo ON fo.client_id = c.client_id JOIN ol ON ol.order_id = fo.order_id
JOIN product_master p ON p.product_id = ol.product_id
WHERE (CAST(c.client_id AS VARCHAR) = lower(trim('${client_info}')) OR lower(trim(c.email)) = lower(trim('${client_info}')))
  AND CAST(fo.order_date AS DATE) >= DATE '${date_from}' AND fo.order_date <= TIMESTAMP '${as_of}'
