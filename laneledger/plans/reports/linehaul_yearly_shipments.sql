-- uses: shipment_master
SELECT year(actual_shipped)::INT AS shipped_year, origin_state, carrier_mode, count(*) AS shipments
FROM shipment_master
WHERE contains(bol_number, 'LH') AND shipped_year IS NOT NULL AND carrier_mode IS NULL
GROUP BY ALL
