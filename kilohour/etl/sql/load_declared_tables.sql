WITH counts AS (
    SELECT 'energy' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {{clean_energy}})
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count)
    UNION ALL
    SELECT 'weather', *
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {{clean_weather}}
                   WHERE coalesce(length(city_name), 0) <= 100)
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE non_null_count)
), declared (table_name, names) AS (
    VALUES ('weather', ['market_id', 'date_time', 'city_name', 'avg_temp', 'wind_speed', 'humidity']),
           ('energy', ['market_id', 'date_time', 'generation_biomass',
                       'generation_hydro_pumped_storage_consumption',
                       'generation_hydro_run_of_river_and_poundage', 'generation_hydro_water_reservoir',
                       'generation_other_renewable', 'generation_solar', 'generation_wind_onshore',
                       'total_renewable_generation', 'forecast_solar_day_ahead',
                       'forecast_wind_onshore_day_ahead', 'total_load_forecast', 'total_load_actual',
                       'price_day_ahead', 'price_actual', 'price_difference',
                       'price_lag_1d', 'price_lag_7d', 'price_lag_30d'])
)
SELECT table_name, column_name, list_position(names, column_name) AS column_position,
       CASE column_name WHEN 'market_id' THEN 'bigint' WHEN 'date_time' THEN 'timestamp_ntz'
                        WHEN 'city_name' THEN 'varchar(100)' ELSE 'double' END AS data_type,
       row_count, non_null_count
FROM counts JOIN declared USING (table_name)
