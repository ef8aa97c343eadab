-- uses: activity_rows
WITH reached (feed, stage_no, amount) AS (
    SELECT feed, 1, settlement_total FROM judged_bills
    UNION ALL SELECT feed, 2, settlement_total FROM judged_bills WHERE eligible
    UNION ALL SELECT feed, 3, settlement_total FROM activity_rows
    UNION ALL SELECT feed, 4, settlement_total FROM activity_rows WHERE mode_group IS NOT NULL
    UNION ALL SELECT feed, 5, settlement_total FROM activity_rows WHERE mode_group || ship_lane IS NOT NULL
),
stages AS (SELECT DISTINCT feed, unnest([1, 2, 3, 4, 5]) AS stage_no FROM judged_bills WHERE family IS NOT NULL)
SELECT feed, stage_no, ['staged', 'eligible', 'activity', 'classified', 'on_lane'][stage_no] AS stage,
       count(reached.feed) AS row_count, ifnull(sum(amount), 0)::DECIMAL(18, 4) AS spend,
       (spend - lag(spend) OVER (PARTITION BY feed ORDER BY stage_no))::DECIMAL(18, 4) AS spend_change
FROM stages
LEFT JOIN reached USING (feed, stage_no)
GROUP BY feed, stage_no
