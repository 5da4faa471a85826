WITH named AS (
    SELECT file_id, line_no, market_id,
           map([translate(h, ' -', '__') FOR h IN header], list_resize(fields, len(header))) AS field
    FROM {{delivered_fields}}
    WHERE feed = 'energy' AND NOT is_overlong
), texts AS (
    SELECT file_id, line_no, market_id,
           field['time'] AS time_text,
           field['generation_biomass'] AS generation_biomass,
           field['generation_hydro_pumped_storage_consumption'] AS generation_hydro_pumped_storage_consumption,
           field['generation_hydro_run_of_river_and_poundage'] AS generation_hydro_run_of_river_and_poundage,
           field['generation_hydro_water_reservoir'] AS generation_hydro_water_reservoir,
           field['generation_other_renewable'] AS generation_other_renewable,
           field['generation_solar'] AS generation_solar,
           field['generation_wind_onshore'] AS generation_wind_onshore,
           field['forecast_solar_day_ahead'] AS forecast_solar_day_ahead,
           field['forecast_wind_onshore_day_ahead'] AS forecast_wind_onshore_day_ahead,
           field['total_load_forecast'] AS total_load_forecast,
           field['total_load_actual'] AS total_load_actual,
           field['price_day_ahead'] AS price_day_ahead,
           field['price_actual'] AS price_actual
    FROM named
), numbers AS (
    SELECT file_id, line_no, market_id, time_text,
           try_cast(COLUMNS('^(generation|forecast|total|price)_') AS DOUBLE)
    FROM texts
)
SELECT file_id, line_no, market_id,
       CASE WHEN time_text NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN time_text END AS time_text,
       CASE WHEN isfinite(COLUMNS('^(generation|forecast|total|price)_'))
            THEN COLUMNS('^(generation|forecast|total|price)_') END
FROM numbers
