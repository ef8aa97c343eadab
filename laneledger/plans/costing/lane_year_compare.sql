-- uses: exact_year_pairs
SELECT lane, fiscal_period, go_live_flag, COLUMNS('^data_'),
       COLUMNS('(cogs|cost|cube|weight)_202')::DOUBLE, trailers_2024, trailers_2025,
       if(cogs_2024 = 0, 0, cost_2024 / cogs_2024) AS freight_pct_cogs_2024,
       if(cogs_2025 = 0, 0, cost_2025 / cogs_2025) AS freight_pct_cogs_2025,
       if(trailers_2024 = 0, 0, cost_2024 / trailers_2024) AS cost_per_trailer_2024,
       if(trailers_2025 = 0, 0, cost_2025 / trailers_2025) AS cost_per_trailer_2025,
       if(trailers_2024 = 0, 0, cube_2024 / trailers_2024) AS cube_per_trailer_2024,
       if(trailers_2025 = 0, 0, cube_2025 / trailers_2025) AS cube_per_trailer_2025
FROM exact_year_pairs
