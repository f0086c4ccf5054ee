-- uses: daily_vintages
WITH newest AS (
    SELECT city, valid_date, model, forecast_taken, [min_temperature, max_temperature, rain_probability] AS shown
    FROM daily_vintages
    WHERE valid_date >= DATE '2024-10-27'
        AND model IN ('AccuWeather', 'OpenMeteo-ECMWF', 'OpenMeteo-GFSHRRR', 'MetOffice')
    QUALIFY forecast_taken = max(forecast_taken) OVER (PARTITION BY city, model, valid_date)
)
SELECT city, valid_date, newest_taken,
    accu[1] AS accu_min, accu[2] AS accu_max, accu[3] AS accu_rain,
    ecmwf[1] AS ecmwf_min, ecmwf[2] AS ecmwf_max, ecmwf[3] AS ecmwf_rain,
    gfs[1] AS gfs_min, gfs[2] AS gfs_max, gfs[3] AS gfs_rain,
    met[1] AS met_min, met[2] AS met_max, met[3] AS met_rain
FROM (
    SELECT city, valid_date, max(forecast_taken) AS newest_taken,
        first(shown) FILTER (model = 'AccuWeather') AS accu,
        first(shown) FILTER (model = 'OpenMeteo-ECMWF') AS ecmwf,
        first(shown) FILTER (model = 'OpenMeteo-GFSHRRR') AS gfs,
        first(shown) FILTER (model = 'MetOffice') AS met
    FROM newest
    GROUP BY ALL
)
