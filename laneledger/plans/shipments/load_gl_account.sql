SELECT master_bol_id, max(invoice_gl) AS gl_acc
FROM (SELECT DISTINCT master_bol_id, invoice_number FROM price_charges WHERE invoice_number IS NOT NULL)
LEFT JOIN (SELECT DISTINCT invoice_number, invoice_gl FROM freight_bills) USING (invoice_number)
GROUP BY master_bol_id
