WITH wide AS (
    PIVOT {{scaled_cells}}
    ON measure IN (
        'avg_temp', 'max_temp', 'std_temp', 'avg_wind_speed', 'max_wind_speed', 'std_wind_speed',
        'avg_humidity', 'max_humidity', 'std_humidity', 'generation_biomass',
        'generation_hydro_pumped_storage_consumption', 'generation_hydro_run_of_river_and_poundage',
        'generation_hydro_water_reservoir', 'generation_other_renewable', 'generation_solar',
        'generation_wind_onshore', 'total_renewable_generation', 'forecast_solar_day_ahead',
        'forecast_wind_onshore_day_ahead', 'total_load_forecast', 'total_load_actual', 'price_day_ahead',
        'price_actual', 'price_difference', 'price_lag_1d', 'price_lag_7d', 'price_lag_30d'
    )
    USING any_value(scaled)
    GROUP BY market_id, date_time, split
)
SELECT wide.*, original.price_actual AS price_restored
FROM wide JOIN {{clean_energy}} AS original USING (market_id, date_time)
