-- Productions and quantity per existing product.
SELECT pm.product_id, pm.product_name, count(*) AS production_orders_count, CAST(sum(p.quantity) AS BIGINT) AS total_quantity_produced
FROM production_runs p JOIN product_master pm ON pm.product_id = p.product_id
GROUP BY pm.product_id, pm.product_name
