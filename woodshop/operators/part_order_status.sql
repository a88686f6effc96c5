-- Each purchase with part, pack details and delivery state.
WITH p AS (SELECT DISTINCT * FROM part_purchases)
SELECT p.order_part_id, pm.part_name, p.pack_quantity, COALESCE(o.pack_size, 1) AS parts_in_pack,
       CASE WHEN p.order_delivered IS NULL THEN 'Nie dostarczone' ELSE 'Dostarczone' END AS delivery_status,
       CAST(p.order_date + o.delivery_days AS DATE) AS planned_delivery_date,
       p.order_delivered AS actual_delivery_date
FROM p JOIN supplier_offers o ON o.offer_id = p.offer_id JOIN part_master pm ON pm.part_id = o.part_id
