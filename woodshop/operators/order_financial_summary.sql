-- Per order: current status, net and gross value at the VAT rate valid on the order date.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_date, order_discount FROM (SELECT DISTINCT * FROM furniture_orders)),
sh AS (SELECT DISTINCT * FROM status_history),
lr AS (SELECT * FROM sh WHERE track = 'order' QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1),
vp0 AS (SELECT p.product_id, u.v.vat_id AS vat_id, u.v.start_date AS start_date, u.v.end_date AS end_date FROM product_master p, unnest(p.vat_periods) AS u(v)),
vp AS (SELECT vp0.*, COALESCE(k.rate, 0) AS rate FROM vp0 LEFT JOIN code_lists k ON k.list_name = 'vat' AND k.code_id = vp0.vat_id),
l AS (SELECT ol.order_id, ol.product_id, fo.order_date, ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) AS net
      FROM ol JOIN fo ON fo.order_id = ol.order_id),
x AS (SELECT l.order_id, l.net, COALESCE(vp.rate, 0) AS rate FROM l LEFT JOIN vp ON vp.product_id = l.product_id
        AND CAST(vp.start_date AS TIMESTAMP) <= l.order_date AND (vp.end_date IS NULL OR l.order_date <= CAST(vp.end_date AS TIMESTAMP)))
SELECT x.order_id, k.code_name AS current_status,
       CAST(round(sum(x.net), 2) AS DECIMAL(18,2)) AS total_net_value,
       CAST(round(sum(x.net * (1 + x.rate)), 2) AS DECIMAL(18,2)) AS total_gross_value
FROM x JOIN lr ON lr.subject_id = x.order_id
JOIN code_lists k ON k.list_name = 'order_status' AND k.code_id = lr.status_id
GROUP BY x.order_id, k.code_name
