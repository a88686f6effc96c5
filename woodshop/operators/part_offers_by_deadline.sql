-- Offers arriving by ${deadline} when ordered at ${as_of}.
SELECT o.part_id, o.offer_id, pm.part_name, s.code_name AS company_name,
       CAST(round(o.price, 2) AS DECIMAL(18,2)) AS price, o.delivery_days,
       TIMESTAMP '${as_of}' + o.delivery_days * INTERVAL 1 DAY AS potential_delivery_date
FROM supplier_offers o JOIN part_master pm ON pm.part_id = o.part_id
JOIN code_lists s ON s.list_name = 'supplier' AND s.code_id = o.supplier_id
WHERE o.delivery_days IS NOT NULL
  AND TIMESTAMP '${as_of}' + o.delivery_days * INTERVAL 1 DAY <= CAST(DATE '${deadline}' AS TIMESTAMP)
