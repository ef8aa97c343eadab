-- uses: shipment_master
SELECT date_trunc('month', shipment_created_date)::DATE AS created_month, count(*) AS shipments,
       sum(total_invoice_amount) AS total_spend,
       total_spend / count(total_invoice_amount) AS avg_cost_per_shipment,
       sum(actual_weight) AS total_weight
FROM shipment_master
WHERE year(shipment_created_date) = 2025
GROUP BY created_month
