-- Part stock after the first valid delivery request of each open purchase.
WITH r AS (SELECT DISTINCT * FROM change_requests),
d AS (
  SELECT request_id, requested_at,
         TRY_CAST(trim(json_extract_string(args, '$$.order_part_id')) AS BIGINT) AS order_part_id,
         TRY_CAST(json_extract_string(args, '$$.delivered') AS DATE) AS delivered
  FROM r
  WHERE lower(trim(action)) = 'deliver_part_order' AND json_valid(args) AND json_type(args) = 'OBJECT'
    AND regexp_matches(trim(json_extract_string(args, '$$.order_part_id')), '^-?[0-9]+$$')
    AND regexp_matches(json_extract_string(args, '$$.delivered'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$$')),
firsts AS (SELECT * FROM d WHERE delivered IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_part_id ORDER BY requested_at, request_id) = 1),
p AS (SELECT DISTINCT order_part_id, offer_id, pack_quantity FROM part_purchases WHERE order_delivered IS NULL),
c AS (SELECT o.part_id, CAST(p.pack_quantity AS BIGINT) * COALESCE(o.pack_size, 1) AS units
      FROM firsts f JOIN p ON p.order_part_id = f.order_part_id JOIN supplier_offers o ON o.offer_id = p.offer_id)
SELECT c.part_id, count(*) AS deliveries, CAST(sum(units) AS BIGINT) AS units_delivered,
       CAST(pm.stock.available_units + sum(units) AS BIGINT) AS available_units
FROM c JOIN part_master pm ON pm.part_id = c.part_id
WHERE pm.stock IS NOT NULL
GROUP BY c.part_id, pm.stock.available_units
