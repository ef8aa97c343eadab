-- uses: load_facts
SELECT origin_location_code, dest_location_code, actual_shipped::DATE AS ship_date,
       count(*) AS load_count, count(DISTINCT scac) AS carrier_count, sum(f.total_weight) AS total_weight,
       ifnull(sum(total_invoice_amount), 0) AS total_spend,
       ceil(sum(f.total_weight::DECIMAL(38, 8)) / 44000)::BIGINT AS trailers_needed
FROM load_facts f
WHERE carrier_mode = 'LTL' AND f.total_weight > 0
  AND origin_location_code || dest_location_code || actual_shipped IS NOT NULL
GROUP BY ALL
HAVING trailers_needed < load_count
