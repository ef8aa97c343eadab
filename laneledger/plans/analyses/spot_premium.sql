-- uses: load_facts
SELECT origin_state, dest_state, fiscal_year,
       count(*) FILTER (is_spot) AS spot_loads, count(*) FILTER (NOT is_spot) AS contract_loads,
       sum(total_invoice_amount) FILTER (is_spot) / sum(distance_miles) FILTER (is_spot) AS spot_rate,
       sum(total_invoice_amount) FILTER (NOT is_spot) / sum(distance_miles) FILTER (NOT is_spot) AS contract_rate,
       spot_rate / contract_rate AS rate_ratio
FROM load_facts
WHERE carrier_mode = 'Truckload' AND distance_miles > 0 AND total_invoice_amount > 0
  AND origin_state || dest_state || fiscal_year IS NOT NULL
GROUP BY origin_state, dest_state, fiscal_year
HAVING bool_or(is_spot)
