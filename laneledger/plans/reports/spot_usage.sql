-- uses: shipment_master
WITH inbound AS (
    SELECT fiscal_year, fiscal_period, spot_used, try_cast(settlement_amount::TEXT AS DECIMAL(28, 8)) AS paid,
           ifnull(trim(folded(spot_used), ' ') IN ('TRUE', 'T', 'YES', 'Y', 'ON', '1'), false) AS spot
    FROM shipment_master
    WHERE drop_latest >= TIMESTAMP '2024-01-01' AND contains(bol_number, 'IB')
      AND (carrier_mode, master_bol_status) = ('Truckload', 'Delivered')
),
periods AS (
    SELECT fiscal_year, fiscal_period, count(*) FILTER (spot) AS spots, count(*) AS shipments,
           count(paid) FILTER (spot) AS priced_spots, sum(paid) AS all_paid,
           sum(if(spot, paid, 0)) AS spot_paid, sum(if(spot, 0, paid)) AS other_paid,
           sum(if(spot_used <> 'true', paid, 0)) AS denied_paid
    FROM inbound
    GROUP BY ALL
)
SELECT fiscal_year, fiscal_period, spots AS spot_shipments, shipments AS total_shipments,
       (20000 * spots + shipments) // (2 * shipments) / 100 AS spot_pct,
       '$' || spot_paid::HUGEINT AS spot_total,
       '$' || sign(spot_paid) * ((floor(2 * abs(spot_paid))::HUGEINT + priced_spots) // nullif(2 * priced_spots, 0))
           AS avg_spot,
       '$' || all_paid::HUGEINT AS total_rate,
       '$' || denied_paid::HUGEINT AS not_spot,
       '$' || other_paid::HUGEINT AS non_spot_total
FROM periods
