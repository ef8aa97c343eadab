-- Holds for lines whose quoting is sound.
WITH split AS (
    SELECT list_transform(
               regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
           ) AS cells
    FROM lane_file_lines
    WHERE line_no <> 1 AND line_text NOT IN ('', chr(13))
),
fields AS (SELECT cells, cells[2] AS a, cells[3] AS b, cells[4] AS c, cells[5] AS d, cells[7] AS trailers FROM split)
SELECT cells[1] AS lane, number_text(a)::DOUBLE AS from_lat, number_text(b)::DOUBLE AS from_lng,
       number_text(c)::DOUBLE AS to_lat, number_text(d)::DOUBLE AS to_lng,
       cells[6] AS colr, trailers AS total_trl_text,
       if(contains(trailers, '.'), NULL, try_cast(number_text(trailers) AS INT)) AS total_trl,
       cells[8] AS o_bus, cells[9] AS d_bus,
       from_lat + from_lng IS NOT NULL AND (c IS NULL) = (to_lat IS NULL) AND (d IS NULL) = (to_lng IS NULL) AS usable
FROM fields
