SELECT ts, day(ts)::INTEGER AS day FROM staging_events
