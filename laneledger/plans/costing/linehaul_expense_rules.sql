-- uses: judged_bills
SELECT feed, bol, po_number, bu, settlement_total, lh_expense, contract_trl, overflow_trl, return_trl, lh_trl
FROM judged_bills
WHERE family = 'lh'
