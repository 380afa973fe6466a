-- uses: climate_panel_load, top_region_weights
WITH weights AS (SELECT *, count(*) OVER () AS chosen FROM top_region_weights)
SELECT year_month,
       if(count(temperature) = chosen, sum(weight * temperature), NULL) AS temperature,
       if(count(humidity) = chosen, sum(weight * humidity), NULL) AS humidity,
       if(count(precipitation) = chosen, sum(weight * precipitation), NULL) AS precipitation,
       count(*)::INTEGER AS regions_present
FROM climate_panel_load JOIN weights USING (region)
GROUP BY year_month, chosen
