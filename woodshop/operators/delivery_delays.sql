-- Late part purchases at ${as_of}: delivered after plan, or undelivered with the plan's midnight before as_of.
WITH p AS (SELECT DISTINCT * FROM part_purchases),
dim AS (
  SELECT o.offer_id, pm.part_name, s.code_name AS supplier_name, o.delivery_days
  FROM supplier_offers o
  JOIN part_master pm ON pm.part_id = o.part_id
  JOIN code_lists s ON s.list_name = 'supplier' AND s.code_id = o.supplier_id
  WHERE o.delivery_days IS NOT NULL)
SELECT p.order_part_id, dim.part_name, dim.supplier_name,
       CAST(p.order_date + dim.delivery_days AS DATE) AS planned_delivery_date,
       p.order_delivered AS actual_delivery_date,
       CAST(COALESCE(p.order_delivered, CAST(TIMESTAMP '${as_of}' AS DATE)) - CAST(p.order_date + dim.delivery_days AS DATE) AS INT) AS delay_days,
       CASE WHEN p.order_delivered IS NULL THEN 'Zaległe (nie dostarczone)' ELSE 'Dostarczone po terminie' END AS delay_type
FROM p JOIN dim ON dim.offer_id = p.offer_id
WHERE p.order_delivered > CAST(p.order_date + dim.delivery_days AS DATE)
   OR (p.order_delivered IS NULL AND CAST(CAST(p.order_date + dim.delivery_days AS DATE) AS TIMESTAMP) < TIMESTAMP '${as_of}')
