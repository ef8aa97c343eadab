-- Every bill once per facility match at either end. The destination's id is still open.
-- uses: judged_bills
WITH plants AS (
    SELECT *, CASE WHEN dc_name[1:3] <> 'PRO' THEN string_split(dc_name, '-')[1]
                   WHEN contains(dc_name, '-') THEN string_split(dc_name[4:], '-')[1]
                   WHEN dc_name IS NOT NULL THEN '' END AS own_id
    FROM facilities
)
SELECT b.*, o.xd_flag AS origin_xd_flag, o.dc_name AS origin_plant_name, o.own_id AS origin_id_original,
       ifnull(o.sto_transactional_id, o.own_id) AS origin_plant_id,
       d.xd_flag AS dest_xd_flag, d.bus_org AS dest_source_business, d.dc_name AS dest_plant_name,
       d.own_id AS dest_id_original,
       ifnull(d.sto_transactional_id, d.own_id) AS dest_if_transfer,
       ifnull(d.lh_transactional_id, d.own_id) AS dest_if_linehaul
FROM judged_bills b
LEFT JOIN plants o ON o.site_name = origin_name AND o.zip_5 = string_split(origin_zip, '-')[1]
LEFT JOIN plants d ON d.site_name = dest_name AND d.zip_5 = string_split(dest_zip, '-')[1]
