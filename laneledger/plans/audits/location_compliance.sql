-- uses: load_endpoints
WITH sides AS (SELECT master_bol_id, unnest(['shipper', 'consignee']) AS side, load_owner FROM loads),
broken (master_bol_id, side, rule_name) AS (
    SELECT master_bol_id, side, 'missing' FROM sides ANTI JOIN load_endpoints USING (master_bol_id, side)
    UNION
    SELECT master_bol_id, side, 'ambiguous' FROM (SELECT DISTINCT * FROM load_endpoints)
    GROUP BY master_bol_id, side HAVING count(*) > 1
    UNION
    SELECT master_bol_id, side, 'unknown_state' FROM load_endpoints ANTI JOIN state_regions ON state = state_code
    UNION
    SELECT master_bol_id, side, 'bad_zip' FROM load_endpoints
    WHERE regexp_full_match(zip, '\d{5}(-\d{4})?') IS NOT TRUE
    UNION
    SELECT master_bol_id, side, 'bad_position' FROM load_endpoints
    WHERE latitude + longitude IS NULL OR abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 AND longitude = 0
)
SELECT master_bol_id, side, rule_name, load_owner FROM broken NATURAL JOIN sides
