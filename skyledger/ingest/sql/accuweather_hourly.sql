-- uses: hourly_rows
SELECT * FROM hourly_rows WHERE model = 'AccuWeather'
