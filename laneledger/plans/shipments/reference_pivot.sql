SELECT master_bol_id,
       max(info) FILTER (kind = 'BOL') AS bol_number,
       max(info) FILTER (kind = 'PRO') AS pro_number,
       ifnull(string_agg(tidied, ', ' ORDER BY tidied) FILTER (kind = 'PO Number'), '') AS po_number,
       max(info) FILTER (kind = 'SAP BOL') AS sap_bol_number,
       max(info) FILTER (kind = 'Shipment Number') AS shipment_number,
       max(info) FILTER (kind = 'Order Number') AS order_number,
       max(info) FILTER (kind = 'Load Number') AS load_number,
       max(info) FILTER (kind = 'Spot Quote Carrier') AS spot_used,
       max('true') FILTER (kind = 'PO Number' AND contains(folded(info), 'OVERFLOW')) AS overflow,
       max(list_filter(['LH', 'IB', 'STO'], lambda label: contains(info, label))[1]) FILTER (kind = 'BOL')
           AS direction
FROM (
    SELECT master_bol_id, reference_type AS kind, reference_info AS info,
           regexp_replace(reference_info, '[ /|,]+', ',', 'g') AS tidied
    FROM load_references
    WHERE ref_level = 'load'
)
GROUP BY master_bol_id
