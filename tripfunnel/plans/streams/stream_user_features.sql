-- uses: incremental_feature_refresh
SELECT * FROM incremental_feature_refresh
