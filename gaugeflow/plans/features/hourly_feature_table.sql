-- uses: feature_variants
SELECT * EXCLUDE (aligned) FROM feature_variants WHERE NOT aligned
