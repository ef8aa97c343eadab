-- uses: activity_rows
WITH RECURSIVE direct AS (
    SELECT origin_plant_id AS origin, dest_plant_id AS dest,
           ((sum(settlement_total) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)) AS cents
    FROM activity_rows
    WHERE mode_group IS NOT NULL AND carrier_mode IN ('Truckload', 'Intermodal') AND settlement_total > 0
      AND origin_plant_id NOT IN ('', dest_plant_id) AND dest_plant_id <> ''
    GROUP BY ALL
),
routes (origin, dest, cents, legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, cents, 1 FROM direct
    UNION
    SELECT r.origin, leg.dest, min(r.cents + leg.cents), min(r.legs) + 1
    FROM routes r
    JOIN direct leg ON leg.origin = r.dest AND leg.dest <> r.origin
    LEFT JOIN recurring.routes held ON held.origin = r.origin AND held.dest = leg.dest
    WHERE (held.cents <= r.cents + leg.cents) IS NOT TRUE
    GROUP BY r.origin, leg.dest
)
SELECT origin AS origin_plant_id, dest AS dest_plant_id, (routes.cents::BIGINT * 0.01)::DECIMAL(18, 2) AS best_cost,
       legs, (direct.cents::BIGINT * 0.01)::DECIMAL(18, 2) AS direct_cost
FROM routes
LEFT JOIN direct USING (origin, dest)
