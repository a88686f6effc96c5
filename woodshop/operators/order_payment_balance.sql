-- Per order with lines: gross value at the valid VAT rate against recorded payments, balance and payment state.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo0 AS (SELECT DISTINCT * FROM furniture_orders),
fo AS (SELECT order_id, client_id, order_date, order_discount FROM fo0),
vp0 AS (SELECT p.product_id, u.v.vat_id AS vat_id, u.v.start_date AS start_date, u.v.end_date AS end_date FROM product_master p, unnest(p.vat_periods) AS u(v)),
vp AS (SELECT vp0.*, COALESCE(k.rate, 0) AS rate FROM vp0 LEFT JOIN code_lists k ON k.list_name = 'vat' AND k.code_id = vp0.vat_id),
l AS (SELECT ol.order_id, ol.product_id, fo.order_date, ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) AS net
      FROM ol JOIN fo ON fo.order_id = ol.order_id),
x AS (SELECT l.order_id, l.net * (1 + COALESCE(vp.rate, 0)) AS gross FROM l LEFT JOIN vp ON vp.product_id = l.product_id
        AND CAST(vp.start_date AS TIMESTAMP) <= l.order_date AND (vp.end_date IS NULL OR l.order_date <= CAST(vp.end_date AS TIMESTAMP))),
g AS (SELECT order_id, CAST(round(COALESCE(sum(gross), 0), 2) AS DECIMAL(18,2)) AS gross_value FROM x GROUP BY order_id),
pay AS (SELECT order_id, sum(amount) AS paid, count(*) AS n FROM (
          SELECT DISTINCT f.order_id, u.p.payment_id AS payment_id, u.p.amount AS amount, u.p.payment_date AS payment_date
          FROM fo0 f, unnest(f.payments) AS u(p)) GROUP BY order_id),
y AS (SELECT g.order_id, fo.client_id, g.gross_value, CAST(round(COALESCE(pay.paid, 0), 2) AS DECIMAL(18,2)) AS paid_amount,
             CAST(COALESCE(pay.n, 0) AS BIGINT) AS payments
      FROM g JOIN fo ON fo.order_id = g.order_id LEFT JOIN pay ON pay.order_id = g.order_id)
SELECT order_id, client_id, gross_value, paid_amount, payments, CAST(gross_value - paid_amount AS DECIMAL(18,2)) AS balance,
       CASE WHEN paid_amount <= 0 THEN 'unpaid' WHEN paid_amount < gross_value THEN 'partly_paid'
            WHEN paid_amount = gross_value THEN 'paid' ELSE 'overpaid' END AS payment_state
FROM y
