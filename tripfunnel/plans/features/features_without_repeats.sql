-- uses: ordered_events=ordered_events_without_repeats, feature_generation_job
SELECT * FROM feature_generation_job
