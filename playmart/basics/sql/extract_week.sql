SELECT ts, week(ts)::INTEGER AS week FROM staging_events
