-- uses: activity_rows
WITH sums AS (
    SELECT ship_year AS fiscal_year, ship_period, ship_lane, sum(paid) AS cost,
           sum(if(lh, paid, 0)) AS lh_cost, sum(if(lh, 0, paid)) AS sto_cost,
           sum(if(lh AND whole, paid, 0)) AS truckload_lh_cost,
           sum(if(NOT lh AND whole, paid, 0)) AS truckload_sto_cost,
           truckload_lh_cost + truckload_sto_cost AS total_truckload_cost,
           lh_cost - truckload_lh_cost AS ltl_cost, count(*) AS trailers
    FROM (SELECT *, ifnull(settlement_total, 0) AS paid, mode_group = 'LH' AS lh,
                 carrier_mode IN ('Truckload', 'Intermodal') AS whole
          FROM activity_rows)
    WHERE mode_group IS NOT NULL AND ship_year IN (2024, 2025)
    GROUP BY ship_year, ship_period, ship_lane
)
SELECT fiscal_year, ship_period, ship_lane,
       list_position(string_split('FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC JAN', ' '), ship_period)
           AS fiscal_period,
       COLUMNS('cost$')::DECIMAL(18, 4), trailers
FROM sums
