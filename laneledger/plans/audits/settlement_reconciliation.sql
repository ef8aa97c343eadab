WITH lines AS (
    SELECT invoice_number, 'sheet' AS side, try_cast(number_text(settlement_total) AS DECIMAL(18, 4)) AS amount
    FROM price_charges
    UNION ALL
    SELECT invoice_number, 'bill', settlement_total FROM (SELECT DISTINCT * FROM freight_bills)
)
SELECT invoice_number, max(amount) FILTER (side = 'sheet') AS sheet_amount,
       (sum(amount) FILTER (side = 'bill'))::DECIMAL(18, 4) AS billed_amount,
       try_cast(billed_amount::DECIMAL(28, 4) - sheet_amount AS DECIMAL(18, 4)) AS difference,
       CASE WHEN count(DISTINCT side) = 1 THEN min(side) || '_only'
            WHEN difference IS NULL THEN 'no_amount'
            ELSE if(difference = 0, 'agrees', 'differs') END AS finding
FROM lines
WHERE invoice_number IS NOT NULL
GROUP BY invoice_number
