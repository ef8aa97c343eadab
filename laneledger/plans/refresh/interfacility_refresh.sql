-- uses: lane_cost_waterfall, golive_period_summary
SELECT output_name, row_count, ifnull(spend, 0)::DOUBLE AS spend
FROM (
    SELECT 'sto_activity', count(*), sum(settlement_total) FROM sto_activity
    UNION ALL SELECT 'linehaul_activity', count(*), sum(settlement_total) FROM linehaul_activity
    UNION ALL SELECT 'interfacility_weekly', count(*), sum(total_spend) FROM interfacility_weekly
    UNION ALL SELECT 'lane_cost_waterfall', count(*), sum(cost_2024 + cost_2025) FROM lane_cost_waterfall
    UNION ALL SELECT 'lane_mix_waterfall', count(*), sum(cost_2024 + cost_2025) FROM lane_mix_waterfall
    UNION ALL SELECT 'golive_period_summary', count(*),
                     sum(golive_cost_2024 + golive_cost_2025 + nongolive_cost_2024 + nongolive_cost_2025)
              FROM golive_period_summary
) totals (output_name, row_count, spend)
