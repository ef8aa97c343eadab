SELECT master_bol_id, po_number, count(*) AS mentions,
       po_number = max(po_number) OVER (PARTITION BY master_bol_id) AS is_greatest
FROM (
    SELECT master_bol_id, unnest(regexp_extract_all(reference_info, '[^ /|,]+')) AS po_number
    FROM load_references
    WHERE ref_level = 'shipment' AND reference_type = 'PO Number'
)
GROUP BY master_bol_id, po_number
