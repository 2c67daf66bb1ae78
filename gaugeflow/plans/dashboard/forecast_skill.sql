-- uses: forecast_verification
SELECT basin_id, target, count(*) AS n_forecasts, count(observed) AS n_verified,
       avg(forecast_error) AS bias, avg(abs(forecast_error)) AS mae,
       sqrt(avg(forecast_error ^ 2)) AS rmse, avg(abs(current_value - observed)) AS no_change_mae,
       avg(direction_hit::INTEGER) AS hit_rate
FROM forecast_verification
GROUP BY basin_id, target
