SELECT ts, hour(ts)::INTEGER AS hour FROM staging_events
