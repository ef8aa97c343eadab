-- uses: published_master
SELECT master_bol_id, shipment_id, bol_number, pro_number, po_number, sap_bol_number, order_number, spot_used,
       direction, shipment_created_date, drop_latest,
       origin_plant_id, origin_site_name, origin_city, origin_state, origin_addr_type,
       dest_plant_id, dest_site_name, dest_city, dest_state, dest_addr_type,
       lane_state_to_state, lane_description, rp_region,
       carrier_name, scac, carrier_mode, service_days, distance_miles,
       master_bol_status, latest_activity_type, latest_activity_status,
       actual_weight, package_count, total_package_weight,
       invoice_number, invoice_date, total_invoice_amount, settlement_amount,
       line_haul_charges, fuel_charges, accessorial_charges, gl_acc, cost_per_mile, load_owner,
       transit_hrs, pickup_appt, actual_shipped, delivery_appt, actual_delivery,
       reporting_cc, reporting_dc, p_late_reason, d_late_reason, fiscal_year, fiscal_period, last_updated
FROM published_master
