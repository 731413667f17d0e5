SELECT ts, dayofweek(ts)::INTEGER AS weekday FROM staging_events
