-- uses: lane_year_compare
WITH rated AS (
    SELECT *, ['Low', 'Medium', 'High'][1 + (least(cogs_2024, cogs_2025) >= 10000)::INT
                                          + (least(cogs_2024, cogs_2025) >= 50000)::INT] AS volume_confidence,
           if(volume_confidence = 'Low', 0.5, NULL) AS cap,
           least(freight_pct_cogs_2024, cap) AS old_rate, least(freight_pct_cogs_2025, cap) AS new_rate,
           freight_pct_cogs_2025 - freight_pct_cogs_2024 AS share_change,
           cost_2025::DECIMAL(18, 4) - cost_2024::DECIMAL(18, 4) AS cost_change
    FROM lane_year_compare
)
SELECT lane, fiscal_period, go_live_flag, COLUMNS('^data_'), volume_confidence,
       COLUMNS('^cogs_'), cogs_2025 / nullif(cogs_2024, 0) - 1 AS cogs_pct_change,
       COLUMNS('^lh_cogs_'), lh_cogs_2025 / nullif(lh_cogs_2024, 0) - 1 AS lh_cogs_pct_change,
       COLUMNS('^sto_cogs_'), sto_cogs_2025 / nullif(sto_cogs_2024, 0) - 1 AS sto_cogs_pct_change,
       COLUMNS('^cost_202'), cost_change::DOUBLE AS total_cost_diff,
       total_cost_diff / nullif(cost_2024, 0) AS cost_pct_change,
       COLUMNS('_cost_202'),
       lh_cost_2025 / nullif(lh_cost_2024, 0) - 1 AS lh_cost_pct_change,
       sto_cost_2025 / nullif(sto_cost_2024, 0) - 1 AS sto_cost_pct_change,
       COLUMNS('^cube_202'), cube_2025 / nullif(cube_2024, 0) - 1 AS cube_pct_change,
       COLUMNS('^weight_'), weight_2025 / nullif(weight_2024, 0) - 1 AS weight_pct_change,
       COLUMNS('^freight_pct_'),
       old_rate * (cogs_2025 - cogs_2024) AS cogs_volume_effect,
       (new_rate - old_rate) * cogs_2025 AS fcogs_leverage,
       trailers_2025 * (cost_per_trailer_2025 - cost_per_trailer_2024) AS cost_per_trailer_rate_impact,
       round(fcogs_leverage - cost_per_trailer_rate_impact, 4) AS mvl_util_impact,
       round(total_cost_diff - cogs_volume_effect - 2 * fcogs_leverage, 4) AS waterfall_check,
       round(total_cost_diff - cogs_volume_effect - fcogs_leverage, 4) AS waterfall_residual,
       COLUMNS('^trailers_'), trailers_2025 / nullif(trailers_2024, 0) - 1 AS trailers_pct_change,
       COLUMNS('_per_trailer_202'),
       cube_per_trailer_2025 / nullif(cube_per_trailer_2024, 0) - 1 AS cube_per_trailer_pct_change,
       ['Savings', 'No Change', 'Cost Increase'][2 + sign(cost_change)] AS cost_trend,
       ['Improved Efficiency', 'No Change in Efficiency', 'Decreased Efficiency'][
           2 + if(abs(share_change) > 1e-15 * abs(freight_pct_cogs_2024), sign(share_change), 0)] AS efficiency_trend
FROM rated
