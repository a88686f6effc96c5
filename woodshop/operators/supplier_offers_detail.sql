-- Offers of known parts and suppliers with rounded price.
SELECT o.offer_id, pm.part_name, s.code_name AS supplier_name,
       CAST(round(o.price, 2) AS DECIMAL(18,2)) AS price, o.delivery_days, COALESCE(o.pack_size, 1) AS pack_size
FROM supplier_offers o JOIN part_master pm ON pm.part_id = o.part_id
JOIN code_lists s ON s.list_name = 'supplier' AND s.code_id = o.supplier_id
