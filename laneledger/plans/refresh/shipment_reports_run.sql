-- uses: top_lanes, carrier_performance, monthly_spend, spot_usage, origin_monthly_shipments
-- uses: linehaul_yearly_shipments, dc_pair_extract, direction_extract, bol_number_search
-- uses: reference_search, load_lookup, master_freshness
SELECT 'shipment_master' AS output_name, count(*) AS row_count FROM shipment_master
UNION ALL SELECT 'top_lanes', count(*) FROM top_lanes
UNION ALL SELECT 'carrier_performance', count(*) FROM carrier_performance
UNION ALL SELECT 'monthly_spend', count(*) FROM monthly_spend
UNION ALL SELECT 'spot_usage', count(*) FROM spot_usage
UNION ALL SELECT 'origin_monthly_shipments', count(*) FROM origin_monthly_shipments
UNION ALL SELECT 'linehaul_yearly_shipments', count(*) FROM linehaul_yearly_shipments
UNION ALL SELECT 'dc_pair_extract', count(*) FROM dc_pair_extract
UNION ALL SELECT 'direction_extract', count(*) FROM direction_extract
UNION ALL SELECT 'bol_number_search', count(*) FROM bol_number_search
UNION ALL SELECT 'reference_search', count(*) FROM reference_search
UNION ALL SELECT 'load_lookup', count(*) FROM load_lookup
UNION ALL SELECT 'master_freshness', count(*) FROM master_freshness
