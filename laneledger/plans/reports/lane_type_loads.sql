-- uses: shipment_master
SELECT origin_addr_type || '-' || dest_addr_type AS lane_type, carrier_mode, master_bol_status, load_owner,
       count(DISTINCT master_bol_id) AS load_count
FROM shipment_master
WHERE load_owner IS NOT NULL
GROUP BY ALL
