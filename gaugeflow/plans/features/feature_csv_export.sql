-- uses: hourly_feature_table
SELECT * FROM hourly_feature_table
