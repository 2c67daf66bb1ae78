-- uses: forecast_board
SELECT * FROM forecast_board
