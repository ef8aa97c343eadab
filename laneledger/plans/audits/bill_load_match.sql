WITH billed AS (
    SELECT row_number() OVER (ORDER BY feed, bol, pro_number, po_number, invoice_number) AS bill,
           feed, bol, pro_number, po_number, invoice_number,
           count(*) AS bill_rows, ifnull(sum(settlement_total), 0)::DECIMAL(38, 4) AS spend
    FROM freight_bills
    GROUP BY feed, bol, pro_number, po_number, invoice_number
), bill_numbers AS (
    SELECT bill, kind, unnest(regexp_extract_all(text, '[0-9]{6,}')) AS number
    FROM (
        SELECT bill, unnest(['BOL', 'PRO', 'PO Number', 'invoice']) AS kind,
               unnest([bol, pro_number, po_number, invoice_number]) AS text
        FROM billed
    )
), load_numbers AS (
    SELECT master_bol_id, reference_type AS kind, unnest(regexp_extract_all(reference_info, '[0-9]{6,}')) AS number
    FROM load_references
    WHERE reference_type IN ('BOL', 'PRO', 'PO Number')
    UNION ALL
    SELECT master_bol_id, 'invoice', unnest(regexp_extract_all(invoice_number, '[0-9]{6,}')) FROM price_charges
), best_pairs AS (
    SELECT bill, master_bol_id AS id, master_bol_status AS status, count(DISTINCT kind) AS fields
    FROM bill_numbers JOIN load_numbers USING (kind, number) JOIN loads USING (master_bol_id)
    GROUP BY bill, master_bol_id, master_bol_status
    QUALIFY fields = max(fields) OVER (PARTITION BY bill)
)
SELECT feed, bol, pro_number, po_number, invoice_number, bill_rows, spend,
       ifnull(max(fields), 0)::INT AS fields_agreeing, count(id) AS best_loads,
       if(count(id) = 1, min(id), NULL) AS master_bol_id, if(count(id) = 1, min(status), NULL) AS master_bol_status
FROM billed LEFT JOIN best_pairs USING (bill)
GROUP BY feed, bol, pro_number, po_number, invoice_number, bill_rows, spend
