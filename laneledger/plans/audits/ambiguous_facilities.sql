-- Each activity row's share of what its ends add, counted from the activity as it is built.
-- uses: activity_rows
WITH listed AS (
    SELECT site_name, zip_5, count(*) AS entries,
           if(count(DISTINCT [dc_name, sto_transactional_id, lh_transactional_id]) = 1, 'repeated', 'rival') AS finding
    FROM facilities
    GROUP BY ALL
),
pairs AS (
    SELECT feed[1:3] = 'lh_' AS is_linehaul, origin_name, string_split(origin_zip, '-')[1] AS origin_zip_5,
           dest_name, string_split(dest_zip, '-')[1] AS dest_zip_5,
           count(*) AS activity_rows, (ifnull(sum(settlement_total), 0) * 10000)::HUGEINT AS units,
           count(DISTINCT [origin_xd_flag, origin_plant_name, origin_plant_id]) AS origin_forms,
           count(DISTINCT [dest_xd_flag, dest_source_business, dest_plant_name, dest_plant_id]) AS dest_forms
    FROM activity_rows
    GROUP BY ALL
),
multiplied AS (
    SELECT pairs.*, if(is_linehaul, ifnull(o.entries, 1), origin_forms) AS origins,
           if(is_linehaul, ifnull(d.entries, 1), dest_forms) AS destinations
    FROM pairs
    LEFT JOIN listed o ON o.site_name = origin_name AND o.zip_5 = origin_zip_5
    LEFT JOIN listed d ON d.site_name = dest_name AND d.zip_5 = dest_zip_5
),
billed AS (
    SELECT unnest([origin_name, dest_name]) AS site_name, unnest([origin_zip_5, dest_zip_5]) AS zip_5,
           activity_rows // (origins * destinations) AS bills,
           units // (origins * destinations) * unnest([origins - 1, origins * (destinations - 1)]) AS added_units
    FROM multiplied
)
SELECT listed.*, sum(bills)::BIGINT AS bill_ends, (sum(added_units)::BIGINT * 0.0001)::DECIMAL(18, 4) AS added_spend
FROM listed NATURAL JOIN billed
WHERE entries > 1
GROUP BY ALL
