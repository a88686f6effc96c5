-- Offers of suppliers matching '${info}' by id or literal name fragment, ignoring case.
SELECT o.offer_id, o.supplier_id, s.code_name AS company_name, pm.part_name,
       CAST(round(o.price, 2) AS DECIMAL(18,2)) AS price, o.delivery_days, COALESCE(o.pack_size, 1) AS pack_size
FROM supplier_offers o
JOIN code_lists s ON s.list_name = 'supplier' AND s.code_id = o.supplier_id
JOIN part_master pm ON pm.part_id = o.part_id
WHERE CAST(s.code_id AS VARCHAR) = '${info}' OR contains(lower(s.code_name), lower('${info}'))
