-- Per supplier purchase value, mean delay, purchases and late purchases at ${as_of}.
WITH p AS (SELECT DISTINCT * FROM part_purchases),
x AS (
  SELECT s.code_id AS supplier_id, s.code_name, o.price, p.pack_quantity,
         CAST(p.order_date + o.delivery_days AS DATE) AS planned,
         COALESCE(p.order_delivered, CAST(TIMESTAMP '${as_of}' AS DATE)) AS eff
  FROM p JOIN supplier_offers o ON o.offer_id = p.offer_id
  JOIN code_lists s ON s.list_name = 'supplier' AND s.code_id = o.supplier_id)
SELECT supplier_id, code_name AS company_name,
       CAST(round(sum(price * pack_quantity), 2) AS DECIMAL(18,2)) AS total_value,
       avg(CAST(eff - planned AS DOUBLE)) AS avg_delay,
       count(*) AS total_orders,
       count(CASE WHEN eff > planned THEN 1 END) AS delayed_orders_count
FROM x GROUP BY supplier_id, code_name
