-- Sales, VAT, payments and part purchases by month.
WITH o AS (SELECT DISTINCT * FROM furniture_orders),
v AS (SELECT product_id, unnest(vat_periods) AS p FROM product_master),
s AS (SELECT l.item_id, any_value(o.order_date) AS booked, any_value(l.quantity * l.unit_price * (1 - COALESCE(o.order_discount, 0))) AS net,
             COALESCE(arg_max(COALESCE(c.rate, 0), struct_pack(a := v.p.start_date, b := -v.p.vat_id)) FILTER (v.p IS NOT NULL), 0) AS rate
      FROM (SELECT DISTINCT * FROM order_lines) l JOIN o USING (order_id)
      LEFT JOIN v ON v.product_id = l.product_id AND v.p.start_date <= o.order_date AND (v.p.end_date IS NULL OR o.order_date <= v.p.end_date)
      LEFT JOIN code_lists c ON c.list_name = 'vat' AND c.code_id = v.p.vat_id
      GROUP BY l.item_id),
a AS (SELECT booked, net, net * rate AS vat, 0 AS paid, 0 AS parts FROM s
      UNION ALL SELECT p.payment_date, 0, 0, p.amount, 0 FROM (SELECT unnest(payments) AS p FROM o)
      UNION ALL SELECT b.order_date, 0, 0, 0, f.price * b.pack_quantity FROM (SELECT DISTINCT * FROM part_purchases) b JOIN supplier_offers f USING (offer_id))
SELECT date_trunc('month', booked)::DATE, round(COALESCE(sum(net), 0), 2), round(COALESCE(sum(vat), 0), 2), round(COALESCE(sum(paid), 0), 2),
       round(COALESCE(sum(parts), 0), 2) FROM a GROUP BY 1
