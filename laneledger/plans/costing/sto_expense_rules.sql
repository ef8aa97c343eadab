-- uses: judged_bills
SELECT feed, bol, po_number, bu, settlement_total,
       sto_expense, hds_transfer_trl, hdp_transfer_trl, yard_shuttle_moves_trl, return_trl
FROM judged_bills
WHERE family = 'sto'
