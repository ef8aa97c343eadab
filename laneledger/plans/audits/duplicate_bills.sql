SELECT bol, scac, settlement_total, count(*) AS bill_rows,
       count(DISTINCT invoice_number) AS invoice_numbers, count(DISTINCT feed) AS feeds,
       min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
       if(invoice_numbers > 1, 'rebilled', 'repeated') AS finding,
       (sum(settlement_total) - settlement_total)::DECIMAL(18, 4) AS excess_amount
FROM freight_bills
WHERE feed NOT IN ('sto_accrual_2025', 'lh_accrual_2025') AND bol IS NOT NULL AND settlement_total > 0
GROUP BY bol, scac, settlement_total
HAVING bill_rows > 1
