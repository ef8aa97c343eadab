-- The lowest id spreads from load to load until nothing changes.
-- uses: po_explode
WITH RECURSIVE links AS (SELECT master_bol_id, po_number FROM po_explode WHERE regexp_full_match(po_number, '\d{6,}')),
labels (master_bol_id, group_id) USING KEY (master_bol_id) AS (
    SELECT DISTINCT master_bol_id, master_bol_id FROM links
    UNION
    SELECT master_bol_id, min(offered)
    FROM (SELECT po_number, min(group_id) AS offered FROM labels NATURAL JOIN links GROUP BY po_number) offers
    JOIN links USING (po_number)
    JOIN recurring.labels held USING (master_bol_id)
    WHERE offered < held.group_id
    GROUP BY master_bol_id
),
sizes AS (
    SELECT group_id, count(DISTINCT master_bol_id) AS group_loads, count(DISTINCT po_number) AS group_orders
    FROM labels NATURAL JOIN links
    GROUP BY group_id
)
SELECT master_bol_id, group_id, group_loads, group_orders FROM labels NATURAL JOIN sizes
