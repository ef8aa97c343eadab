-- uses: lane_mix_waterfall
WITH padded AS (
    FROM lane_mix_waterfall
    UNION ALL BY NAME
    SELECT DISTINCT fiscal_period, unnest([true, false]) AS go_live_flag FROM lane_mix_waterfall
),
sums AS (
    SELECT fiscal_period, go_live_flag, coalesce(sum(COLUMNS('^(cogs|cost)_202|_effect$')), 0)
    FROM padded
    GROUP BY ALL
),
figures AS (
    SELECT fiscal_period, go_live_flag,
           cogs_2024, cogs_2025, cogs_2025 - cogs_2024 AS cogs_change,
           cost_2024, cost_2025, cost_2025 - cost_2024 AS cost_change,
           cost_2024 / nullif(cogs_2024, 0) AS freight_pct_2024, cost_2025 / nullif(cogs_2025, 0) AS freight_pct_2025,
           cogs_volume_effect AS volume_effect, freight_rate_effect AS rate_effect, lane_mix_effect
    FROM sums
)
FROM (SELECT fiscal_period, COLUMNS(* EXCLUDE (fiscal_period, go_live_flag)) AS "golive_\0"
      FROM figures WHERE go_live_flag) live
NATURAL JOIN
     (SELECT fiscal_period, COLUMNS(* EXCLUDE (fiscal_period, go_live_flag)) AS "nongolive_\0"
      FROM figures WHERE NOT go_live_flag) not_live
ORDER BY fiscal_period
LIMIT 10
