-- uses: shipment_master
SELECT carrier_name, scac, count(*) AS shipments,
       avg(total_invoice_amount / actual_weight) FILTER (actual_weight > 0) AS avg_cost_per_lb,
       avg(service_days) AS avg_service_days, sum(total_invoice_amount) AS total_spend
FROM shipment_master
WHERE year(shipment_created_date) = 2025 AND total_invoice_amount > 0
GROUP BY ALL
