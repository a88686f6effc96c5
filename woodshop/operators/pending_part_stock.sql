-- Units ordered but not delivered, per part.
WITH p AS (SELECT DISTINCT * FROM part_purchases)
SELECT o.part_id, CAST(sum(CAST(p.pack_quantity AS BIGINT) * COALESCE(o.pack_size, 1)) AS BIGINT) AS pending_units, count(*) AS pending_orders
FROM p JOIN supplier_offers o ON o.offer_id = p.offer_id
WHERE p.order_delivered IS NULL GROUP BY o.part_id
