-- uses: shipment_master
WITH parts (master_bol_id, part) AS (
    SELECT master_bol_id, 'shipment' FROM shipment_weights
    UNION ALL SELECT master_bol_id, 'carrier' FROM responsible_carriers
    UNION ALL SELECT master_bol_id, side FROM load_endpoints
    UNION ALL SELECT master_bol_id, side || ' plant' FROM truckload_plants
    UNION ALL SELECT master_bol_id, 'region' FROM consignee_regions
    UNION ALL SELECT master_bol_id, 'cost centre' FROM consignee_cost_centers
    UNION ALL SELECT master_bol_id, stage FROM late_reasons
),
multiplied AS (
    SELECT master_bol_id, count(*) AS master_rows,
           sum(total_invoice_amount) - max(total_invoice_amount) AS overstated_amount
    FROM shipment_master
    GROUP BY ALL
    HAVING master_rows > 1
)
SELECT master_bol_id, master_rows,
       count(*) FILTER (part = 'shipment') AS shipment_rows, count(*) FILTER (part = 'carrier') AS carrier_rows,
       count(*) FILTER (part = 'shipper') AS shipper_rows, count(*) FILTER (part = 'consignee') AS consignee_rows,
       count(*) FILTER (part = 'shipper plant') AS origin_plant_rows,
       count(*) FILTER (part = 'consignee plant') AS dest_plant_rows,
       count(*) FILTER (part = 'region') AS region_rows, count(*) FILTER (part = 'cost centre') AS cost_center_rows,
       count(*) FILTER (part = 'pickup') AS pickup_reason_rows,
       count(*) FILTER (part = 'delivery') AS delivery_reason_rows,
       overstated_amount
FROM multiplied
JOIN parts USING (master_bol_id)
GROUP BY ALL
