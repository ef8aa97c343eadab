-- Amounts are whole ten-thousandths and rates are fractions, so that the rounding to cents is exact.
-- uses: lane_mix
WITH whole AS (
    SELECT *, (COLUMNS('^(cogs|cost|cube)_(202.)$')::DECIMAL(28, 4) * 10000)::HUGEINT AS "whole_\1_\2",
           ['Low', 'Medium', 'High'][1 + (least(cogs_2024, cogs_2025) >= 10000)::INT
                                       + (least(cogs_2024, cogs_2025) >= 50000)::INT] AS volume_confidence
    FROM lane_mix
),
rates AS (
    SELECT *,
           if(cogs_2024 = 0, [0, 1], [whole_cost_2024 * sign(cogs_2024), abs(whole_cogs_2024)]) AS old_share,
           if(cogs_2025 = 0, [0, 1], [whole_cost_2025 * sign(cogs_2025), abs(whole_cogs_2025)]) AS new_share,
           if(volume_confidence = 'Low' AND 2 * old_share[1] > old_share[2], [1, 2], old_share) AS old_rate,
           if(volume_confidence = 'Low' AND 2 * new_share[1] > new_share[2], [1, 2], new_share) AS new_rate,
           whole_cogs_2025 * old_rate[1] - whole_cost_2024 * old_rate[2] AS volume_step,
           2 * whole_cogs_2025 * new_rate[1] // new_rate[2] * old_rate[2] - 2 * whole_cogs_2025 * old_rate[1]
               AS twice_rate_step
    FROM whole
)
SELECT lane, fiscal_period, go_live_flag, volume_confidence,
       cogs_2024, cogs_2025, cogs_2025 / nullif(cogs_2024, 0) - 1 AS cogs_pct_change,
       cost_2024, cost_2025, (whole_cost_2025 - whole_cost_2024) / 10000 AS total_cost_diff,
       total_cost_diff / nullif(cost_2024, 0) AS cost_pct_change,
       COLUMNS('^lane_mix_'), COLUMNS('^freight_pct_'),
       (volume_step + sign(volume_step) * 50 * old_rate[2]) // (100 * old_rate[2]) / 100 AS cogs_volume_effect,
       (twice_rate_step + sign(twice_rate_step) * 100 * old_rate[2]) // (200 * old_rate[2]) / 100
           AS freight_rate_effect,
       trailers_2024, trailers_2025, trailers_2025 / nullif(trailers_2024, 0) - 1 AS trailers_pct_change,
       ifnull(round(whole_cost_2024 // nullif(trailers_2024, 0), -2), 0) / 10000 AS cost_per_trailer_2024,
       ifnull(round(whole_cost_2025 // nullif(trailers_2025, 0), -2), 0) / 10000 AS cost_per_trailer_2025,
       ifnull(round(whole_cube_2024 // nullif(trailers_2024, 0), -2), 0) / 10000 AS cube_per_trailer_2024,
       ifnull(round(whole_cube_2025 // nullif(trailers_2025, 0), -2), 0) / 10000 AS cube_per_trailer_2025,
       ['Savings', 'No Change', 'Cost Increase'][2 + sign(total_cost_diff)] AS cost_trend,
       ['Improved Efficiency', 'No Change in Efficiency', 'Decreased Efficiency'][
           2 + sign(new_share[1] * old_share[2] - old_share[1] * new_share[2])] AS efficiency_trend
FROM rates
