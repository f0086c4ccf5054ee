-- uses: daily_rows
SELECT * FROM daily_rows WHERE model = 'AccuWeather'
