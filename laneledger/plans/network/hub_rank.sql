-- uses: load_facts
WITH RECURSIVE flows AS (
    SELECT origin_location_code AS origin, dest_location_code AS dest, count(*) AS moved
    FROM load_facts
    WHERE origin <> dest
    GROUP BY ALL
),
sites AS (
    SELECT site, sum(arriving)::BIGINT AS loads_in, sum(leaving)::BIGINT AS loads_out, count(*) OVER () AS n
    FROM (SELECT unnest([origin, dest]) AS site, unnest([0, moved]) AS arriving, unnest([moved, 0]) AS leaving
          FROM flows)
    GROUP BY site
),
scores (step, site, score) AS (
    SELECT 0, site, 1 / n FROM sites
    UNION ALL
    SELECT step + 1, site,
           0.15 / n + 0.85 * (ifnull(received, 0) + sum(if(loads_out = 0, score, 0)) OVER () / n)
    FROM scores
    JOIN sites USING (site)
    LEFT JOIN (
        SELECT dest AS site, sum(score * moved / loads_out) AS received
        FROM scores JOIN sites USING (site) JOIN flows ON origin = scores.site
        GROUP BY dest
    ) USING (site)
    WHERE step < 20
)
SELECT site AS location_code, loads_in, loads_out, score FROM scores NATURAL JOIN sites WHERE step = 20
