-- uses: shipment_master
SELECT strftime(actual_shipped, '%Y/%m') AS month_year, origin_site_name, count(*) AS shipments
FROM shipment_master
WHERE month_year IS NOT NULL AND regexp_matches(folded(origin_city), 'ST ORLEN|VESKAMOOR')
GROUP BY ALL
