-- Purchase proposals at ${as_of} for stocked parts at or below minimum with nothing on the way.
WITH p AS (SELECT DISTINCT * FROM part_purchases),
busy AS (SELECT DISTINCT o.part_id FROM p JOIN supplier_offers o ON o.offer_id = p.offer_id WHERE p.order_delivered IS NULL),
s AS (SELECT part_id, stock.available_units AS a, stock.min_units AS mn, stock.max_units AS mx,
             CAST(trunc(0.8 * stock.max_units - stock.available_units) AS BIGINT) AS target
      FROM part_master WHERE stock IS NOT NULL),
best AS (SELECT * FROM supplier_offers WHERE price IS NOT NULL AND delivery_days IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY price, delivery_days, offer_id) = 1)
SELECT s.part_id, best.offer_id, best.supplier_id,
       CAST(ceil(s.target / COALESCE(best.pack_size, 1)) AS INT) AS packs,
       CAST(ceil(s.target / COALESCE(best.pack_size, 1)) AS BIGINT) * COALESCE(best.pack_size, 1) AS units_ordered,
       CAST(TIMESTAMP '${as_of}' AS DATE) AS order_date
FROM s JOIN best ON best.part_id = s.part_id
WHERE s.a <= s.mn AND s.target > 0 AND s.part_id NOT IN (SELECT part_id FROM busy)
