-- All 103 columns of the shipment master.
-- uses: load_headers, shipment_weights, responsible_carriers, package_summary, latest_activity
-- uses: latest_invoice, load_gl_account, reference_pivot, shipment_milestones, late_reasons
-- uses: load_endpoints, truckload_plants, consignee_regions, consignee_cost_centers
WITH ends AS (SELECT * EXCLUDE (address_2) FROM load_endpoints),
plants AS (SELECT master_bol_id, side, plant_id, xd_flag, bus_org FROM truckload_plants),
combined AS (
    FROM load_headers
    NATURAL LEFT JOIN shipment_weights
    NATURAL LEFT JOIN responsible_carriers
    NATURAL LEFT JOIN package_summary
    NATURAL LEFT JOIN latest_activity
    NATURAL LEFT JOIN latest_invoice
    NATURAL LEFT JOIN load_gl_account
    NATURAL LEFT JOIN reference_pivot
    NATURAL LEFT JOIN shipment_milestones
    NATURAL LEFT JOIN consignee_regions
    NATURAL LEFT JOIN consignee_cost_centers
    NATURAL LEFT JOIN (SELECT master_bol_id, COLUMNS(* EXCLUDE (master_bol_id, side)) AS "origin_\0"
                       FROM ends WHERE side = 'shipper') shippers
    NATURAL LEFT JOIN (SELECT master_bol_id, COLUMNS(* EXCLUDE (master_bol_id, side)) AS "dest_\0"
                       FROM ends WHERE side = 'consignee') consignees
    NATURAL LEFT JOIN (SELECT master_bol_id, COLUMNS(* EXCLUDE (master_bol_id, side)) AS "origin_\0"
                       FROM plants WHERE side = 'shipper') origin_plants
    NATURAL LEFT JOIN (SELECT master_bol_id, COLUMNS(* EXCLUDE (master_bol_id, side)) AS "dest_\0"
                       FROM plants WHERE side = 'consignee') dest_plants
    NATURAL LEFT JOIN (SELECT master_bol_id, reason_code AS p_late_reason
                       FROM late_reasons WHERE stage = 'pickup') pickup_reasons
    NATURAL LEFT JOIN (SELECT master_bol_id, reason_code AS d_late_reason
                       FROM late_reasons WHERE stage = 'delivery') delivery_reasons
)
SELECT * EXCLUDE (fiscal_quarter, total_planned_weight, avg_width, avg_length, avg_height, latest_activity_date,
                  activity_info, settlement_reason, pickup_arrived, state_province, region_name),
       origin_state || '-' || dest_state AS lane_state_to_state,
       format('{}, {} to {}, {}', origin_city, origin_state, dest_city, dest_state) AS lane_description,
       if(total_invoice_amount > 0 AND distance_miles > 0, total_invoice_amount / distance_miles, NULL)
           AS cost_per_mile
FROM combined
WHERE coalesce(origin_state, dest_state) IS NOT NULL
