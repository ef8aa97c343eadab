WITH expected AS (
    SELECT unnest(['sto_invoice_2024', 'sto_invoice_2025', 'sto_edi_2024', 'sto_edi_2025', 'sto_accrual_2025',
                   'lh_invoice_2024', 'lh_invoice_2025', 'lh_accrual_2025']) AS feed, true AS is_expected
),
staged AS (SELECT feed, count(*) AS bills, sum(settlement_total) AS amount FROM freight_bills GROUP BY feed)
SELECT feed, CASE WHEN is_expected IS NULL THEN 'unknown' WHEN bills IS NULL THEN 'missing' ELSE 'costed' END AS finding,
       ifnull(bills, 0) AS row_count, ifnull(amount, 0) AS spend
FROM staged FULL JOIN expected USING (feed)
