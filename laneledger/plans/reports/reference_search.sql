-- uses: shipment_master
SELECT *
FROM shipment_master
WHERE contains(concat_ws(' ', pro_number, po_number, sap_bol_number, order_number), '00012')
