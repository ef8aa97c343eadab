-- uses: load_headers, shipment_weights, load_endpoints, reference_pivot, latest_invoice, shipment_milestones
WITH first_carriers AS (
    SELECT master_bol_id, c.scac, c.carrier_mode, number_text(c.distance)::DOUBLE AS distance_miles
    FROM (SELECT master_bol_id, list_filter(carriers, lambda x: x.carrier_type = 'Responsible')[1] AS c FROM loads)
),
weights AS (SELECT master_bol_id, sum(actual_weight) AS total_weight FROM shipment_weights GROUP BY ALL),
chosen AS (
    SELECT DISTINCT ON (master_bol_id, side) master_bol_id, side, location_code, state
    FROM load_endpoints
    ORDER BY ALL NULLS LAST
),
ends AS (
    SELECT master_bol_id,
           max(location_code) FILTER (side = 'shipper') AS origin_location_code,
           max(state) FILTER (side = 'shipper') AS origin_state,
           max(location_code) FILTER (side = 'consignee') AS dest_location_code,
           max(state) FILTER (side = 'consignee') AS dest_state
    FROM chosen
    GROUP BY master_bol_id
)
SELECT master_bol_id, master_bol_status, report_dt, fiscal_year, fiscal_period,
       scac, carrier_mode, distance_miles, total_weight,
       origin_location_code, origin_state, dest_location_code, dest_state, bol_number, direction,
       ifnull(trim(folded(spot_used), ' ') IN ('TRUE', 'T', 'YES', 'Y', 'ON', '1'), false) AS is_spot,
       total_invoice_amount, settlement_amount, line_haul_charges, fuel_charges, accessorial_charges,
       yard_pull_charge, pickup_appt, pickup_arrived, actual_shipped, delivery_appt, drop_arrived,
       delivery_complete, actual_delivery, transit_hrs,
       if(total_invoice_amount > 0 AND total_weight > 0, total_invoice_amount / total_weight, NULL)
           AS cost_per_pound,
       if(total_weight > 0 AND distance_miles > 0, total_weight / distance_miles, NULL) AS pounds_per_mile
FROM load_headers
NATURAL LEFT JOIN first_carriers
NATURAL LEFT JOIN weights
NATURAL LEFT JOIN ends
NATURAL LEFT JOIN reference_pivot
NATURAL LEFT JOIN latest_invoice
NATURAL LEFT JOIN shipment_milestones
