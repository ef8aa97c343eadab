-- Compares all names with all. DuckDB counts edits in bytes, so each pair's other characters are first
-- replaced by ASCII control characters, one apiece.
WITH unmatched AS (
    SELECT site_name, zip_5, count(*) AS mentions
    FROM (SELECT unnest([origin_name, dest_name]) AS site_name,
                 string_split(unnest([origin_zip, dest_zip]), '-')[1] AS zip_5
          FROM freight_bills)
    ANTI JOIN facilities USING (site_name, zip_5)
    WHERE site_name IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT u.site_name, f.site_name AS suggested_name,
           trim(folded(u.site_name), ' ') AS typed, trim(folded(f.site_name), ' ') AS known,
           array_to_string(list_distinct(regexp_extract_all(typed || known, '[^ -~]')), '') AS odd,
           array_to_string(list_transform(range(1, 32), lambda code: chr(code::INT)), '') AS controls
    FROM (SELECT DISTINCT site_name FROM unmatched) u
    JOIN (SELECT DISTINCT site_name FROM facilities) f
      ON abs(length(trim(u.site_name, ' ')) - length(trim(f.site_name, ' '))) <= 2
),
closest AS (
    SELECT DISTINCT ON (site_name) site_name, suggested_name,
           levenshtein(translate(typed, odd, controls), translate(known, odd, controls))::INT AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    ORDER BY site_name, edit_distance, suggested_name
)
SELECT u.*, suggested_name, edit_distance,
       EXISTS (FROM facilities f WHERE f.site_name = suggested_name AND f.zip_5 = u.zip_5) AS zip_agrees
FROM unmatched u
LEFT JOIN closest USING (site_name)
