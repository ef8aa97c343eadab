-- uses: load_facts, consignee_cost_centers, load_gl_account, latest_invoice
WITH posted AS (
    SELECT (SELECT min(reporting_cc) FROM consignee_cost_centers c WHERE c.master_bol_id = f.master_bol_id) AS reporting_cc,
           gl_acc, try_cast(f.total_invoice_amount::TEXT AS DECIMAL(18, 4)) AS amount,
           reported.year_period AS incurred_in, invoiced.year_period AS billed_in
    FROM load_facts f
    LEFT JOIN load_gl_account USING (master_bol_id)
    JOIN latest_invoice i USING (master_bol_id)
    JOIN fiscal_days reported ON reported.date_date = f.report_dt
    LEFT JOIN fiscal_days invoiced ON invoiced.date_date = i.invoice_date
    WHERE master_bol_status = 'Delivered' AND amount IS NOT NULL
),
periods AS (
    SELECT DISTINCT year_period FROM fiscal_days
    WHERE year_period <= (SELECT max(greatest(incurred_in, billed_in)) FROM posted)
)
SELECT reporting_cc, gl_acc, year_period,
       sum(if(incurred_in < year_period, amount, 0) - if(billed_in < year_period, amount, 0)) AS opening_balance,
       sum(if(incurred_in = year_period, amount, 0)) AS incurred,
       sum(if(billed_in = year_period, amount, 0)) AS billed,
       sum(if(incurred_in <= year_period, amount, 0) - if(billed_in <= year_period, amount, 0)) AS closing_balance
FROM posted JOIN periods ON year_period >= least(incurred_in, billed_in)
GROUP BY ALL
