-- uses: latest_observation, city_rain_stats
SELECT * FROM latest_observation LEFT JOIN city_rain_stats USING (run_ts, city)
