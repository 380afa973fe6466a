-- uses: climate_panel_load, top_region_weights
SELECT year_month,
       max(temperature) FILTER (region_rank = 1) AS temperature_1,
       max(temperature) FILTER (region_rank = 2) AS temperature_2,
       max(temperature) FILTER (region_rank = 3) AS temperature_3,
       max(temperature) FILTER (region_rank = 4) AS temperature_4,
       max(temperature) FILTER (region_rank = 5) AS temperature_5,
       max(humidity) FILTER (region_rank = 1) AS humidity_1,
       max(humidity) FILTER (region_rank = 2) AS humidity_2,
       max(humidity) FILTER (region_rank = 3) AS humidity_3,
       max(humidity) FILTER (region_rank = 4) AS humidity_4,
       max(humidity) FILTER (region_rank = 5) AS humidity_5,
       max(precipitation) FILTER (region_rank = 1) AS precipitation_1,
       max(precipitation) FILTER (region_rank = 2) AS precipitation_2,
       max(precipitation) FILTER (region_rank = 3) AS precipitation_3,
       max(precipitation) FILTER (region_rank = 4) AS precipitation_4,
       max(precipitation) FILTER (region_rank = 5) AS precipitation_5
FROM climate_panel_load JOIN top_region_weights USING (region)
GROUP BY year_month
