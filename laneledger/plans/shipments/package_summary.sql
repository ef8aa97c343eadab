SELECT master_bol_id, count(*) AS package_count,
       sum(actual) AS total_package_weight, sum(planned) AS total_planned_weight,
       avg(w) AS avg_width, avg(l) AS avg_length, avg(h) AS avg_height,
       sum(w * l * h) AS total_cubic_inches
FROM (
    SELECT master_bol_id,
           number_text(p.actual_weight)::DOUBLE AS actual, number_text(p.planned_weight)::DOUBLE AS planned,
           number_text(p.width_in)::DOUBLE AS w, number_text(p.length_in)::DOUBLE AS l,
           number_text(p.height_in)::DOUBLE AS h
    FROM (SELECT master_bol_id, unnest(packages) AS p FROM loads)
    WHERE p.actual_weight <> '0'
)
GROUP BY master_bol_id
