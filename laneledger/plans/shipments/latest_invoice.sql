-- uses: invoice_charges
SELECT DISTINCT ON (master_bol_id) *
FROM invoice_charges
ORDER BY ALL DESC NULLS LAST
