SELECT ts, month(ts)::INTEGER AS month FROM staging_events
