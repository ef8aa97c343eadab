-- uses: load_facts
SELECT fiscal_year, ['region', 'division', NULL, 'company'][1 + grouping(rp_div, rp_region)] AS grain,
       rp_div, rp_region, count(*) AS load_count, count(yard_pull_charge) AS yard_pull_loads,
       sum(ifnull(total_invoice_amount, 0)) AS total_spend, sum(coalesce(COLUMNS('_charges$'), 0))
FROM (
    SELECT f.*, ifnull(r.rp_div, 'No Division') AS rp_div, ifnull(r.rp_region, 'No Region') AS rp_region
    FROM load_facts f
    LEFT JOIN state_regions r ON state_code = dest_state
)
WHERE fiscal_year IS NOT NULL
GROUP BY fiscal_year, ROLLUP (rp_div, rp_region)
