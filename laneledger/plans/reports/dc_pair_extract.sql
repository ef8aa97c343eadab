-- uses: shipment_master
SELECT *
FROM (SELECT origin_plant_id || '-' || dest_plant_id AS dc_to_dc, * FROM shipment_master)
WHERE fiscal_year = 2025 AND starts_with(folded(dc_to_dc), 'QV11-')
