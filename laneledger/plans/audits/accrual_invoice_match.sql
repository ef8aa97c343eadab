-- uses: judged_bills
WITH accruals AS (
    SELECT feed, family, bol, invoice_match, count(*) AS accrual_rows,
           ifnull(sum(settlement_total), 0)::DECIMAL(18, 4) AS accrued
    FROM judged_bills
    WHERE kind = 'accrual'
    GROUP BY ALL
)
SELECT a.feed, a.bol, a.invoice_match, accrual_rows, accrued, count(b.feed) AS bill_rows,
       ifnull(sum(b.settlement_total), 0)::DECIMAL(18, 4) AS billed,
       if(a.invoice_match = 'No Match', if(bill_rows > 0, 'counted_twice', 'agrees'),
          if(bill_rows > 0, 'agrees', 'not_counted')) AS finding
FROM accruals a
LEFT JOIN judged_bills b ON b.family = a.family AND b.bol = a.bol AND b.kind <> 'accrual'
GROUP BY a.feed, a.bol, a.invoice_match, accrual_rows, accrued
