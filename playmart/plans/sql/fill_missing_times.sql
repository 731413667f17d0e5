WITH staging_events AS (
    SELECT start_time AS ts FROM stored_songplays EXCEPT SELECT start_time FROM stored_time
)
SELECT * FROM {{build_time}}
