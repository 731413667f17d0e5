SELECT ts, year(ts)::INTEGER AS year FROM staging_events
