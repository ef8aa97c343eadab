-- Every bill with the expenses and trailer flags that the rules of its feed give it.
WITH words AS (
    SELECT *,
           contains(folded(po_number), 'RTN') AS rtn, contains(folded(po_number), 'YARD') AS yard,
           contains(folded(po_number), 'SHUTTLE') AS shuttle, contains(folded(po_number), 'OVERFLOW') AS overflow,
           contains(if(family = 'sto' AND feed_year = 2025, folded(scac), folded(pro_number)), 'BD') AS balance_due
    FROM freight_bills
    LEFT JOIN (
        VALUES ('sto', 'invoice', 2024), ('sto', 'invoice', 2025), ('sto', 'edi', 2024), ('sto', 'edi', 2025),
               ('sto', 'accrual', 2025), ('lh', 'invoice', 2024), ('lh', 'invoice', 2025), ('lh', 'accrual', 2025)
    ) feeds (family, kind, feed_year) ON feed = concat_ws('_', family, kind, feed_year)
),
cases AS (
    SELECT *,
           CASE WHEN family <> 'sto' THEN NULL
                WHEN kind = 'invoice' AND gl_account_match = 'Transfer'
                    THEN {transfer: NOT rtn AND NOT yard AND NOT shuttle, move: yard OR shuttle, back: rtn}
                WHEN kind = 'edi'
                    THEN {transfer: gl_account_match = 'Transfer' AND carrier_mode <> 'Small Package',
                          move: gl_account_match = 'Shuttle' AND scac NOT IN ('ACXM', 'NRLG'), back: false}
                WHEN kind = 'accrual' AND invoice_match = 'No Match'
                    THEN {transfer: NOT rtn AND NOT yard, move: yard AND NOT rtn, back: rtn AND NOT yard}
           END AS sto,
           family = 'lh' AND NOT contains(folded(bol), 'CANCELLED') AND po_number IS NOT NULL
               AND (kind = 'invoice' OR invoice_match = 'No Match') AS hauled,
           hauled AND (kind = 'accrual' OR feed_year = 2025 AND NOT balance_due) AS counted,
           kind = 'accrual' OR (ship_year = 2024) = (feed_year = 2024) AS year_fits
    FROM words
)
SELECT *,
       CASE WHEN sto.transfer AND bu IN ('HDS', 'HDP') THEN bu || ' TRANSFER'
            WHEN sto.move THEN 'Yard/ Shuttle Moves'
            WHEN sto.back THEN 'Return Trailer' END AS sto_expense,
       if(sto_expense = 'HDS TRANSFER' AND (kind = 'accrual' OR NOT balance_due), 1, 0) AS hds_transfer_trl,
       if(sto_expense = 'HDP TRANSFER' AND (kind = 'accrual' OR NOT balance_due), 1, 0) AS hdp_transfer_trl,
       if(sto.move AND (feed_year = 2025 OR NOT balance_due), 1, 0) AS yard_shuttle_moves_trl,
       if(sto.back AND (feed_year = 2025 OR NOT balance_due) OR counted AND rtn, 1, 0) AS return_trl,
       if(sto_expense IS NULL, 0, 1) AS sto_trl,
       if(hauled AND year_fits, if(overflow, 'Overflow', if(rtn, 'Return', 'Contract')), NULL) AS lh_expense,
       if(counted AND NOT overflow AND NOT rtn, 1, 0) AS contract_trl,
       if(counted AND lh_expense = 'Overflow', 1, 0) AS overflow_trl,
       if(hauled, 1, 0) AS lh_trl,
       if(coalesce(sto_expense, lh_expense) IS NULL, NULL, upper(family)) AS mode_group,
       CASE WHEN family = 'lh' THEN bu IN ('HDS', 'HDP')
            WHEN ship_year IS DISTINCT FROM feed_year OR family IS NULL THEN false
            WHEN feed_year = 2025 OR gl_account_match = 'Transfer' THEN true
            ELSE gl_account_match = 'Shuttle' AND (kind = 'invoice' OR scac NOT IN ('NRLG', 'CCGY', 'ACXM'))
       END AS eligible
FROM cases
