-- uses: shipment_master
SELECT lane_state_to_state, carrier_mode, count(*) AS shipment_count, sum(actual_weight) AS total_weight,
       avg(total_invoice_amount) AS avg_cost, avg(distance_miles) AS avg_distance
FROM shipment_master
WHERE fiscal_year = 2025
GROUP BY ALL
ORDER BY shipment_count DESC, lane_state_to_state NULLS LAST, carrier_mode NULLS LAST
LIMIT 20
