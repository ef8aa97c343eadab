-- The vendor lanes, given the rows of vendor_resolution as the table resolved_vendors.
-- uses: load_facts
SELECT vendor_name, dest_location_code, fiscal_year, vendor_code,
       count(*) AS load_count, count(*) FILTER (is_spot) AS spot_loads,
       count(actual_delivery - delivery_appt) AS measured_loads,
       count(*) FILTER (actual_delivery > delivery_appt) AS late_loads,
       ifnull(sum(f.total_weight / vendors), 0) AS total_weight,
       ifnull(sum(total_invoice_amount / vendors), 0) AS total_spend,
       sum(total_invoice_amount / vendors) FILTER (f.cost_per_pound IS NOT NULL)
           / sum(f.total_weight / vendors) FILTER (f.cost_per_pound IS NOT NULL) AS cost_per_pound
FROM (SELECT *, count(*) OVER (PARTITION BY master_bol_id) AS vendors FROM resolved_vendors)
JOIN load_facts f USING (master_bol_id)
GROUP BY ALL
