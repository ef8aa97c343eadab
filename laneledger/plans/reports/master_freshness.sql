-- uses: shipment_master
SELECT max(last_updated) AS last_updated, count(*) AS master_rows, count(order_number) AS rows_with_order
FROM shipment_master
