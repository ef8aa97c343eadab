-- uses: shipment_master
SELECT if(bol_number IN ('LH400000001', 'IB400000002', 'STO400000003', 'IB40000000'), 'list', 'wildcard')
           AS found_by, *
FROM shipment_master
WHERE found_by = 'list' OR regexp_matches(bol_number, '(?s)LH40000007|^IB4000001|^STO.*77$')
