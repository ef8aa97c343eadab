-- Both years of each lane and period side by side, with amounts as decimals.
-- uses: cost_volume_match
WITH years AS (
    SELECT ship_lane AS lane, fiscal_period, fiscal_year, bool_or(go_live_flag) AS live, max(data_status) AS status,
           sum(COLUMNS('(cogs|cost)$')), sum(cube_ft) AS "cube", sum(weight_lb) AS weight,
           sum(trailers)::BIGINT AS trailers
    FROM cost_volume_match
    GROUP BY ALL
),
paired AS (
    FROM (SELECT lane, fiscal_period, COLUMNS(* EXCLUDE (lane, fiscal_period, fiscal_year)) AS "\0_2024"
          FROM years WHERE fiscal_year = 2024) earlier
    NATURAL FULL JOIN
         (SELECT lane, fiscal_period, COLUMNS(* EXCLUDE (lane, fiscal_period, fiscal_year)) AS "\0_2025"
          FROM years WHERE fiscal_year = 2025) later
)
SELECT lane, fiscal_period, ifnull(live_2025, live_2024) AS go_live_flag,
       ifnull(status_2024, 'Missing 2024') AS data_status_2024, ifnull(status_2025, 'Missing 2025') AS data_status_2025,
       CASE WHEN greatest(data_status_2024, data_status_2025) = 'Complete Data' THEN 'Complete'
            WHEN status_2024 || lane IS NULL THEN '2025 Only'
            ELSE if(status_2025 IS NULL, '2024 Only', 'Partial Data') END AS data_completeness,
       coalesce(COLUMNS('^cogs_'), 0), coalesce(COLUMNS('^lh_cogs_'), 0), coalesce(COLUMNS('^sto_cogs_'), 0),
       coalesce(COLUMNS('^cost_'), 0), coalesce(COLUMNS('^lh_cost_'), 0), coalesce(COLUMNS('^sto_cost_'), 0),
       coalesce(COLUMNS('^truckload_lh_'), 0), coalesce(COLUMNS('^truckload_sto_'), 0),
       coalesce(COLUMNS('^total_truckload_'), 0), coalesce(COLUMNS('^ltl_'), 0),
       coalesce(COLUMNS('^cube_'), 0), coalesce(COLUMNS('^weight_'), 0), coalesce(COLUMNS('^trailers_'), 0)
FROM paired
